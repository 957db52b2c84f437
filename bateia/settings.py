"""TOML settings: `unfinished` upload names, business `[rules]`, `[files]` patterns and `[[gate]]` quality rules."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from bateia.config import DEFAULT_RULES, Rules
from bateia.errors import BateiaError
from bateia.quality.gate import (
    STANDARD_RULES,
    ForeignKeyRule,
    RowRule,
    Rule,
    UniqueRule,
)
from bateia.sources.feeds import LANDED_FEEDS


class SettingsError(BateiaError):
    """Raised when a settings file contains an unknown key or an unrecognized gate rule."""


@dataclass(frozen=True)
class Settings:
    """Settings that the CLI passes to jobs."""

    rules: Rules = DEFAULT_RULES
    gate: tuple[Rule, ...] = STANDARD_RULES
    files: Mapping[str, str] = field(default_factory=dict)
    unfinished: tuple[str, ...] = ()


def read_settings(path: str) -> Settings:
    """Load settings from a TOML file. Omitted keys use their defaults; unknown keys raise `SettingsError`."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    rules = config.get("rules", {})
    files = config.get("files", {})
    sections = [
        (config, _field_names(Settings)),
        (rules, _field_names(Rules)),
        (files, LANDED_FEEDS),
    ]
    if unknown_keys := [
        key
        for section, valid_keys in sections
        for key in section
        if key not in valid_keys
    ]:
        raise SettingsError(
            f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
        )
    gate_rules = (
        tuple(map(_parse_gate_rule, config["gate"]))
        if "gate" in config
        else STANDARD_RULES
    )
    return Settings(
        Rules(**rules), gate_rules, files, tuple(config.get("unfinished", ()))
    )


def _parse_gate_rule(entry: Mapping[str, str]) -> Rule:
    """Instantiate the rule class whose fields exactly match the entry's keys."""
    for rule_class in (RowRule, UniqueRule, ForeignKeyRule):
        if entry.keys() == _field_names(rule_class):
            return rule_class(**entry)
    raise SettingsError(f"no kind of gate rule has the fields {', '.join(entry)}")


def _field_names(dataclass_type: type) -> set[str]:
    return {member.name for member in fields(dataclass_type)}
