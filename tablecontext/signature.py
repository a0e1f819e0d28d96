"""Typed model input signatures. Records, SQL parameters and agent tools are all derived from one signature."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import IntegralType, NumericType, StructType

from tablecontext.functions.numeric import MAX_FEATURES, all_finite


class SignatureError(ValueError):
    """Raised when a signature is invalid or a table lacks the inputs that a model requires."""


def require_columns(
    schema: StructType, names: Iterable[str], numeric: bool = True
) -> None:
    """Validate that the columns exist and (by default) are numeric, reporting all violations in one error."""
    types = {field.name: field.dataType for field in schema}
    errors = []
    for name in names:
        if name not in types:
            errors.append(f"column '{name}' is missing")
        elif numeric and not isinstance(types[name], NumericType):
            errors.append(
                f"column '{name}' is {types[name].simpleString()}, not numeric"
            )
    if errors:
        raise SignatureError("; ".join(errors))


@dataclass(frozen=True)
class Feature:
    """A model input: its column name, SQL type, description and optional caller-facing alias."""

    column: str
    dtype: str = "double"
    about: str | None = None
    alias: str | None = None

    @property
    def key(self) -> str:
        """The caller-facing name, used as a JSON key or SQL parameter."""
        return self.alias or self.column


@dataclass(frozen=True)
class Signature:
    """The ordered input features of a model."""

    features: tuple[Feature, ...]

    def __post_init__(self) -> None:
        if not 1 <= len(self.features) <= MAX_FEATURES:
            raise SignatureError(
                f"a model takes 1 to {MAX_FEATURES} features, not {len(self.features)}"
            )
        if len(set(self.columns)) < len(self.features):
            raise SignatureError(f"a feature is named twice in {self.columns}")

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    @classmethod
    def of(cls, *columns: str) -> "Signature":
        return cls(tuple(Feature(column) for column in columns))

    @classmethod
    def from_entries(cls, entries: Iterable[Mapping]) -> "Signature":
        """Build a signature from the (feature, dtype, about) entries stored in the registry."""
        return cls(
            tuple(
                Feature(entry["feature"], entry["dtype"], entry["about"])
                for entry in entries
            )
        )

    def to_entries(self) -> list[dict]:
        return [
            {"feature": feature.column, "dtype": feature.dtype, "about": feature.about}
            for feature in self
        ]

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self]

    @property
    def keys(self) -> list[str]:
        return [feature.key for feature in self]

    def infer(self, example_df: DataFrame) -> "Signature":
        """Return a copy of this signature with feature types inferred from the schema of ``example_df``."""
        require_columns(example_df.schema, self.columns)
        integer_cols = {
            field.name
            for field in example_df.schema
            if isinstance(field.dataType, IntegralType)
        }
        return Signature(
            tuple(
                replace(
                    feature,
                    dtype="bigint" if feature.column in integer_cols else "double",
                )
                for feature in self
            )
        )

    def pack(self) -> Column:
        """Pack the feature columns into a struct with caller-facing field names, leaving values unchanged."""
        return struct(*[col(feature.column).alias(feature.key) for feature in self])


@dataclass(frozen=True)
class Layout:
    """The columns of a labelled table: unique bigint key, features, numeric target and optional class label."""

    key: str
    signature: Signature
    target: str
    class_label: str | None = None

    def __post_init__(self) -> None:
        if self.target in self.features:
            raise SignatureError(f"the target '{self.target}' is among the features")

    @property
    def features(self) -> list[str]:
        return self.signature.columns

    def can_score(self) -> Column:
        """Return a predicate matching rows whose features are all finite."""
        return all_finite(self.features)

    def can_teach(self) -> Column:
        """Return a predicate matching valid examples: rows whose features and target are all finite."""
        return all_finite([*self.features, self.target])

    def select(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the key, the features in signature order and the target."""
        require_columns(df.schema, [*self.features, self.target])
        return df.select(self.key, *self.features, self.target)

    def usable(self, df: DataFrame) -> DataFrame:
        """Apply ``select`` and filter to valid examples."""
        return self.select(df).filter(self.can_teach())
