"""The JSON manifest that lists the Parquet folders of a `KeyedTable`."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from tunemill.sources.batch_table import Batch

# Maps each partition to the names of the write folders that contain its rows.
PartitionFolders = Mapping[str, list[str]]


@dataclass(frozen=True)
class Manifest:
    """A table's state at version `number`, which increments with each write.

    Only `unmerged` partitions can contain duplicate keys. `batches` records the last committed
    micro-batch of each stream.
    """

    layout: dict
    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    unmerged: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def select(self, partitions: Collection[str] | None) -> dict[str, list[str]]:
        """Return the folders of the given partitions, or of all partitions if None."""
        return {
            p: f
            for p, f in self.folders.items()
            if partitions is None or p in partitions
        }

    def without(self, replaced: PartitionFolders) -> "Manifest":
        """Return a copy without the replaced folders, keeping any added by concurrent jobs."""
        folders = dict(self.folders)
        for partition, replaced_names in replaced.items():
            current_names = folders.pop(partition, [])
            if not set(replaced_names) <= set(current_names):
                raise OSError(f"another job has rewritten the partition {partition}")
            if remaining_names := [
                name for name in current_names if name not in replaced_names
            ]:
                folders[partition] = remaining_names
        return replace(
            self, folders=folders, unmerged=[p for p in self.unmerged if p in folders]
        )

    def after_write(
        self,
        folder_name: str,
        partitions: Collection[str],
        unique: bool,
        batch: Batch | None,
    ) -> "Manifest":
        """Return the next manifest with the folder added. `unique` means it has no duplicate keys."""
        updated_folders = {
            p: [*self.folders.get(p, []), folder_name] for p in partitions
        }
        unmerged_partitions = {p for p in partitions if p in self.folders or not unique}
        return Manifest(
            self.layout,
            self.number + 1,
            {**self.folders, **updated_folders},
            sorted(unmerged_partitions.union(self.unmerged)),
            self.batches | ({batch.stream: batch.number} if batch else {}),
        )
