"""User-defined model checks and descriptions, read from TOML (default: ``declarations.toml``)."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import SparkSession

from careroll.errors import MalformedFileError, MissingInputError
from careroll.operators.checks import Check
from careroll.sources import filesystem


@dataclass(frozen=True)
class Declarations:
    """Checks, plus descriptions keyed by ``(model, column)``; column is ``None`` at model level."""

    checks: tuple[Check, ...]
    descriptions: Mapping[tuple[str, str | None], str]

    @classmethod
    def parse(cls, text: str) -> "Declarations":
        """Parse declarations from TOML text.

        Raise ``MalformedFileError`` for invalid input, including unknown keys and check names, so
        that a typo cannot silently disable a check.
        """
        checks, descriptions = [], {}

        def parse_entry(model: str, column: str | None, entry: dict) -> None:
            valid_keys = (
                {"description", "checks"}
                if column
                else {"description", "checks", "columns"}
            )
            valid_checks = {"not_null", "unique"} if column else {"non_empty"}
            if unknown := (entry.keys() - valid_keys) | (
                set(entry.get("checks", ())) - valid_checks
            ):
                raise MalformedFileError(
                    f"{column or model} cannot have {', '.join(sorted(unknown))}"
                )
            checks.extend(
                Check(model, column, name) for name in entry.get("checks", ())
            )
            if "description" in entry:
                descriptions[model, column] = str(entry["description"])
            for name, column_entry in entry.get("columns", {}).items():
                parse_entry(model, name, column_entry)

        try:
            for model, entry in tomllib.loads(text).items():
                parse_entry(model, None, entry)
        except (tomllib.TOMLDecodeError, AttributeError, TypeError) as error:
            raise MalformedFileError(
                f"The declarations are laid out wrongly: {error}"
            ) from error
        return cls(tuple(dict.fromkeys(checks)), descriptions)

    def of_columns(self, model: str) -> dict[str, str]:
        """Return a model's column descriptions, keyed by column name."""
        entries = self.descriptions.items()
        return {
            column: text for (name, column), text in entries if name == model and column
        }


DEFAULT_DECLARATIONS = Declarations.parse(
    (resources.files(__package__) / "declarations.toml").read_text("utf-8")
)


def read_declarations(spark: SparkSession, path: str | None) -> Declarations:
    """Read declarations from any Spark-supported file system, or use the defaults if no path."""
    if path is None:
        return DEFAULT_DECLARATIONS
    if (text := filesystem.read_text(spark, path)) is None:
        raise MissingInputError(f"There is no declaration file {path}")
    return Declarations.parse(text)
