"""Extract numeric values from natural-language questions, such as 83,000 from "with $83k income"."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_THOUSAND_SUFFIX = r"\s?(?:k|thousand|tausend)\b"
_AMOUNT = re.compile(rf"([0-9]++(?:[.,][0-9]++)*+)({_THOUSAND_SUFFIX})?", re.IGNORECASE)
_GROUPED_NUMBER = re.compile(
    r"[1-9][0-9]{0,2}([.,])[0-9]{3}(?:\1[0-9]{3})*(?:(?!\1)[.,][0-9]+)?"
)
_LETTER = r"[^\W\d_]"
# Maximum number of characters before a number to search for a feature keyword.
_LOOKBEHIND_CHARS = 60


@dataclass(frozen=True)
class FeaturePatterns:
    """Regular expressions for the keywords that identify a feature.

    ``unit`` is the feature's scale factor. Amounts of 1,000 or more are divided by it, and
    smaller amounts are assumed to be scaled already.
    """

    words: tuple[str, ...]
    unit: float = 1.0

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        keyword = rf"(?<!{_LETTER})(?:{'|'.join(self.words)})(?!{_LETTER})"
        return re.compile(rf"(?i)[\s-]?{keyword}"), re.compile(
            rf"(?i){keyword}[^0-9,;.?!]{{0,20}}\Z"
        )

    def names(self, amount: re.Match) -> bool:
        """Return whether a keyword follows the amount ("4 rooms") or precedes it in the same clause ("rooms: 4")."""
        (suffix, prefix), text, start = self._patterns, amount.string, amount.start()
        return bool(
            suffix.match(text, amount.end())
            or prefix.search(text, max(start - _LOOKBEHIND_CHARS, 0), start)
        )

    def values(self, amount: re.Match) -> Iterator[float]:
        for number in _normalize_number(
            amount[1], counts_thousands=self.unit > 1 and not amount[2]
        ):
            value = float(number + ("e3" if amount[2] else ""))
            if math.isfinite(value):
                yield value / self.unit if value >= 1000 else value


def _normalize_number(digits: str, counts_thousands: bool) -> list[str]:
    """Return a number's possible plain forms, resolving thousands ("83.000") and decimal ("8.325") separators."""
    decimal = digits.replace(",", ".")
    grouped = _GROUPED_NUMBER.fullmatch(digits)
    if not grouped:
        return [decimal] if decimal.count(".") <= 1 else []
    ungrouped = digits.replace(grouped[1], "").replace(",", ".")
    if decimal.count(".") > 1 or (
        counts_thousands and (grouped[1] == "," or digits.endswith("00"))
    ):
        return [ungrouped]
    is_ambiguous = grouped[1] == "," or (counts_thousands and decimal.index(".") > 1)
    return [ungrouped, decimal] if is_ambiguous else [decimal]


def parse_question(
    question: str | None, patterns: Mapping[str, FeaturePatterns]
) -> dict[str, list[float]]:
    """Return each feature's candidate values: none if the question omits it, several if it is ambiguous.

    Each number is assigned to at most one feature, and only assignments covering the most features are used.
    """
    amounts = list(_AMOUNT.finditer(question or ""))
    candidates = []
    for pattern in patterns.values():
        offsets = defaultdict(list)
        for amount in filter(pattern.names, amounts):
            for value in pattern.values(amount):
                offsets[value].append(amount.start())
        # Prune the search: other features can use only a limited number of amounts, so extra candidates have no effect.
        values = list(offsets)[: 2 * len(patterns)]
        candidates.append(
            [
                None,
                *[
                    (offset, value)
                    for value in values
                    for offset in offsets[value][: len(patterns)]
                ],
            ]
        )
    assignments_by_size = defaultdict(list)
    for assignment in product(*candidates):
        used_offsets = [choice[0] for choice in assignment if choice]
        if len(used_offsets) == len(set(used_offsets)):
            assignments_by_size[len(used_offsets)].append(assignment)
    feature_values = {}
    for name, choices in zip(
        patterns, zip(*assignments_by_size[max(assignments_by_size)])
    ):
        values = sorted({choice[1] for choice in choices if choice})
        # NaN represents assignments in which this feature's number is used by another feature.
        feature_values[name] = values + [math.nan] * bool(values and None in choices)
    return feature_values


def extract_feature_values(
    question: str | Column, patterns: Mapping[str, FeaturePatterns]
) -> Column:
    """Apply ``parse_question`` to a column, returning a struct with one array per feature."""

    @arrow_udf(
        StructType([StructField(name, ArrayType(DoubleType())) for name in patterns])
    )
    def parse_batch(questions: pa.Array) -> pa.Array:
        arrow_type = pa.struct({name: pa.list_(pa.float64()) for name in patterns})
        return pa.array(
            [parse_question(text, patterns) for text in questions.to_pylist()],
            arrow_type,
        )

    return parse_batch(question)
