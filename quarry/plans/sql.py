"""Reference SQL kept beside each job: the same result stated declaratively, used by the tests."""

from __future__ import annotations

from importlib import resources

_CONTINUES = "-- continues "


def load_sql(package: str, name: str) -> str:
    """A statement by name. One that starts with ``-- continues other.sql`` goes on where the last
    ``SELECT`` of the other begins, with all its named parts."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    if text.startswith(_CONTINUES):
        first, own = text.split("\n", 1)
        text = load_sql(package, first.removeprefix(_CONTINUES).removesuffix(".sql")).rpartition("\nSELECT")[0] + own
    return text


def sql_names(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
