"""The CLI. Each command is a function whose signature and docstring define its usage."""
