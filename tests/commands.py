"""Helper for invoking the CLI from tests."""

from tillbook import cli


def run(*args: str, **options) -> None:
    cli.main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )
