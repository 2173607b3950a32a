"""Encoding text columns as numbers for models and correlation tables.

Vocabularies are fitted with one aggregation and are the only thing that
reaches the driver; the encoding itself is one ``select`` of ``when``
expressions, so it stays inside whole-stage code generation.  A column for
every value suits tables that people read and is limited to a thousand
values; models take sparse vectors (:func:`feature_vector`), which have no limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TooManyLevels(ValueError):
    """Raised when a text column has more distinct values than a categorical encoding allows."""


@dataclass(frozen=True)
class Vocabulary:
    """Sorted distinct values of each encoded text column."""

    levels: dict[str, list[str]]

    def indicator_names(self, column: str) -> list[str]:
        return [f"{column}_{v}" for v in self.levels[column]]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def fit_vocabulary(df: DataFrame, columns: list[str], max_levels: int = 1000) -> Vocabulary:
    """Distinct non-NULL values of each column, sorted.

    A first aggregation bounds the vocabulary size before any value list is
    built, so a free-text column fails loudly instead of flooding the driver.
    """
    if not columns:
        return Vocabulary({})
    sizes = df.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in columns]).first()
    wide = [c for c in columns if sizes[c] > max_levels]
    if wide:
        raise TooManyLevels(f"columns {wide} have more than {max_levels} distinct values")
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in columns]).first()
    return Vocabulary({c: list(row[c]) for c in columns})


def indicators(column: str, levels: list[str]) -> list[Column]:
    """One 0/1 column per level, named ``<column>_<level>``; NULL gives all zeros."""
    return [
        F.when(F.col(column) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{column}_{v}") for v in levels
    ]


def sorted_index(column: str, levels: list[str]) -> Column:
    """Position of the value among the sorted levels (0-based); NULL stays NULL."""
    out = None
    for i, v in enumerate(levels):
        cond = F.col(column) == F.lit(v)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out.cast("int").alias(column)


def one_hot(df: DataFrame, vocab: Vocabulary, columns: list[str] | None = None) -> DataFrame:
    """Replaces each column with its indicator columns, keeping every level."""
    columns = list(vocab.levels) if columns is None else columns
    keep = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*keep, *[ind for c in columns for ind in indicators(c, vocab.levels[c])])


def auto_encode(df: DataFrame, exclude: tuple[str, ...] = (), max_levels: int = 1000) -> tuple[DataFrame, Vocabulary]:
    """Two-valued text columns become sorted-value indexes, other text columns indicator columns.

    Columns in ``exclude`` (ids, labels) pass through untouched.
    """
    cols = string_columns(df, exclude)
    vocab = fit_vocabulary(df, cols, max_levels)
    out = []
    for f in df.schema.fields:
        if f.name not in cols:
            out.append(F.col(f"`{f.name}`"))
        elif len(vocab.levels[f.name]) == 2:
            out.append(sorted_index(f.name, vocab.levels[f.name]))
        else:
            out.extend(indicators(f.name, vocab.levels[f.name]))
    return df.select(*out), vocab


def feature_vector(df: DataFrame, numeric: list[str], texts: list[str], out: str = "features") -> tuple[DataFrame, list[str]]:
    """Adds one sparse vector of numbers and encoded texts, and names its entries.

    A text column with two values becomes the index of the value among the sorted
    ones, any other an indicator for each value, however many there are.  A missing
    value has no indicator, and the index 2 in a two-valued column.
    """
    encoded, names = df.withColumns({f"_num_{c}": F.col(f"`{c}`").cast("double") for c in numeric}), list(numeric)
    inputs = [f"_num_{c}" for c in numeric]
    if texts:
        indexer = StringIndexer(inputCols=texts, outputCols=[f"_index_{c}" for c in texts], stringOrderType="alphabetAsc",
                                handleInvalid="keep").fit(df)
        encoded = indexer.transform(encoded)
        many = [c for c, values in zip(texts, indexer.labelsArray) if len(values) != 2]
        if many:
            # Missing values have the last index, which gets no indicator.
            encoder = OneHotEncoder(inputCols=[f"_index_{c}" for c in many], outputCols=[f"_values_{c}" for c in many], dropLast=True)
            encoded = encoder.fit(encoded).transform(encoded)
        for c, values in zip(texts, indexer.labelsArray):
            inputs.append(f"_values_{c}" if c in many else f"_index_{c}")
            names += [f"{c}_{v}" for v in values] if c in many else [c]
    vector = VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(encoded)
    return vector.select(*[F.col(f"`{c}`") for c in df.columns], out), names
