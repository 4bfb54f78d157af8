"""Column-name normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalized_name(name: str) -> str:
    """`PU Location` -> `pu_location`: spaces become `_`, letters lower case."""
    return name.replace(" ", "_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Renames every column with `normalized_name`; two names may not collide."""
    new = [normalized_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        seen, clash = set(), []
        for n in new:
            if n in seen:
                clash.append(n)
            seen.add(n)
        raise ValueError(f"normalized column names collide: {sorted(set(clash))}")
    return df.toDF(*new)


def quoted(name: str) -> str:
    """The column name for use in `F.col`, so that dots and backticks in it are taken as they are."""
    return "`" + name.replace("`", "``") + "`"
