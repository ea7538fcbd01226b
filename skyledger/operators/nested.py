"""Flatten nested structs into named top-level columns."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.schemas import SchemaError


def leaf_paths(schema: StructType) -> dict[str, str]:
    """Map the dotted path of each non-struct field to its quoted SQL reference. Arrays are treated as leaves."""
    return {
        ".".join(parts): ".".join(map(_quote_identifier, parts))
        for parts in _iter_leaf_paths(schema)
    }


def require_paths(df: DataFrame, paths: Sequence[str]) -> None:
    """Raise ``SchemaError`` if any of the dotted paths is missing from the schema."""
    available_paths = leaf_paths(df.schema)
    missing_paths = [path for path in paths if path not in available_paths]
    if missing_paths:
        raise SchemaError(f"The input lacks {', '.join(missing_paths)}")


def select_renamed(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select the dotted paths in ``aliases`` as renamed top-level columns, skipping missing paths."""
    path_exprs = leaf_paths(df.schema)
    return df.selectExpr(
        [
            f"{path_exprs[path]} AS {_quote_identifier(name)}"
            for path, name in aliases.items()
            if path in path_exprs
        ]
    )


def flatten(df: DataFrame) -> DataFrame:
    """Return one column per leaf field, named by its dotted path."""
    return select_renamed(df, {path: path for path in leaf_paths(df.schema)})


def _iter_leaf_paths(schema: StructType, *parents: str) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, *parents, field.name)
        else:
            yield (*parents, field.name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
