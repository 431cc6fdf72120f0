"""The currency dimension: tradable currencies, lot scales, labels and checks.

The dimension has no constraints, so a code can appear on several rows. Every
lookup keyed by code therefore first reduces the dimension to one row per code
(the smallest id wins); joins against it can never multiply fact rows. The
reduced lookup holds one row per distinct code, which keeps it small enough for
Spark to broadcast on its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tradable(dim: DataFrame) -> DataFrame:
    """Rows that are not the base currency; a NULL flag is not false, so it is dropped."""
    return dim.where(F.col("is_basic") == F.lit(False))


def tradable_currencies(dim: DataFrame) -> DataFrame:
    """``id, currency, scale`` of every tradable row, repeats kept."""
    return tradable(dim).select("id", "currency", "scale")


def scale_text(scale: Column, compat: bool = False) -> Column:
    """Lot size as text; ``compat`` keeps only three characters, as a varchar(3) cast does."""
    text = F.coalesce(scale.cast("string"), F.lit(""))
    return F.substring(text, 1, 3) if compat else text


def label(currency: Column, scale: Column, compat: bool = False) -> Column:
    """Display name such as ``ABC (1000)``; NULL parts print as empty text."""
    return F.concat(F.coalesce(currency, F.lit("")), F.lit(" ("), scale_text(scale, compat), F.lit(")"))


def currency_labels(dim: DataFrame, compat: bool = False) -> DataFrame:
    """``currency, currency_name`` for every tradable row, repeats kept."""
    return tradable(dim).select("currency", label(F.col("currency"), F.col("scale"), compat).alias("currency_name"))


def currency_count(dim: DataFrame) -> DataFrame:
    """One row ``n``: tradable rows, counted with repeats."""
    return tradable(dim).agg(F.count(F.lit(1)).alias("n"))


def _first_by_id(df: DataFrame, **values: Column) -> DataFrame:
    """One row per code holding ``values`` of its smallest-id row (non-NULL ids first)."""
    picked = F.min(F.struct(F.col("id").isNull().alias("_id_null"), F.col("id").alias("_id"),
                            *[c.alias(name) for name, c in values.items()]))
    return (df.where(F.col("currency").isNotNull()).groupBy("currency").agg(picked.alias("_p"))
            .select("currency", *[F.col(f"_p.{name}").alias(name) for name in values]))


def tradable_scales(dim: DataFrame) -> DataFrame:
    """``currency, scale``: one row per tradable code, scale of its smallest-id row."""
    return _first_by_id(tradable(dim), scale=F.col("scale"))


def tradable_codes(dim: DataFrame) -> DataFrame:
    """Distinct tradable codes."""
    return tradable(dim).where(F.col("currency").isNotNull()).select("currency").distinct()


def currency_ids(dim: DataFrame) -> DataFrame:
    """``currency, currency_id``: smallest id per code over the whole dimension."""
    return dim.where(F.col("currency").isNotNull()).groupBy("currency").agg(F.min("id").alias("currency_id"))


def tradable_labels(dim: DataFrame, compat: bool = False) -> DataFrame:
    """``currency, currency_name``: one label per tradable code, from its smallest-id row."""
    return _first_by_id(tradable(dim), currency_name=label(F.col("currency"), F.col("scale"), compat))


CODE_PATTERN = r"^[A-Z]{3}\z"


def dimension_problems(dim: DataFrame) -> DataFrame:
    """Every (row, problem) that would break joins or labels, plus a base-count row.

    Problems: null_code, bad_code, duplicate_code, null_flag, null_scale,
    bad_scale, duplicate_id; and base_count unless exactly one row is the base.
    """
    from pyspark.sql import Window

    by_code = Window.partitionBy("currency")
    by_id = Window.partitionBy("id")
    flagged = dim.select(
        "id", "currency",
        F.array_compact(F.array(
            F.when(F.col("currency").isNull(), F.lit("null_code")),
            F.when(F.col("currency").isNotNull() & ~F.col("currency").rlike(CODE_PATTERN), F.lit("bad_code")),
            F.when(F.col("currency").isNotNull() & (F.count(F.lit(1)).over(by_code) > 1), F.lit("duplicate_code")),
            F.when(F.col("is_basic").isNull(), F.lit("null_flag")),
            F.when(F.col("scale").isNull(), F.lit("null_scale")),
            F.when(F.col("scale") <= 0, F.lit("bad_scale")),
            F.when(F.col("id").isNotNull() & (F.count(F.lit(1)).over(by_id) > 1), F.lit("duplicate_id")),
        )).alias("problems"),
    )
    per_row = flagged.select("id", "currency", F.explode("problems").alias("problem"))
    base = (dim.agg(F.sum(F.when(F.col("is_basic") == F.lit(True), 1).otherwise(0)).alias("n_base"))
            .where(F.coalesce(F.col("n_base"), F.lit(0)) != 1)
            .select(F.lit(None).cast("int").alias("id"), F.lit(None).cast("string").alias("currency"),
                    F.lit("base_count").alias("problem")))
    return per_row.unionByName(base)


class DimensionError(ValueError):
    """The currency dimension cannot be loaded as it is."""


def require_unique_codes(dim: DataFrame) -> None:
    """Fail the load when a currency code repeats; joins by code would multiply rows."""
    repeated = (dim.where(F.col("currency").isNotNull()).groupBy("currency").count()
                .where(F.col("count") > 1).limit(5).collect())
    if repeated:
        codes = ", ".join(r["currency"] for r in repeated)
        raise DimensionError(f"currency codes repeat in the dimension: {codes}")
