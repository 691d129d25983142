"""Load business rules and input table locations from a TOML file."""

import os
import tomllib
from typing import NamedTuple

from funnelbook.rules import Rules
from funnelbook.sources.inputs import Location


class Config(NamedTuple):
    """The parsed ``[rules]`` and ``[tables.NAME]`` sections of a config file."""

    rules: Rules
    tables: dict[str, list[Location]]


def read_config(path: str | os.PathLike) -> Config:
    """Read a config file whose keys are the fields of :class:`Rules` and :class:`Location`, rejecting unknown keys.

    To union a table from multiple locations, use one ``[[tables.NAME]]`` section per location.
    """
    with open(path, "rb") as file:
        sections = tomllib.load(file)
    if unknown_sections := sorted(sections.keys() - set(Config._fields)):
        raise ValueError(f"{path}: unknown sections: {', '.join(unknown_sections)}")
    try:
        tables = {
            name: [
                Location(**location)
                for location in (
                    locations if isinstance(locations, list) else [locations]
                )
            ]
            for name, locations in sections.get("tables", {}).items()
        }
        return Config(Rules(**sections.get("rules", {})), tables)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
