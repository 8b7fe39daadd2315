"""Column expressions for file names and client paths, which may use slashes, backslashes or both."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr


def extension(name_col: str) -> Column:
    """Return the text after the last dot with ASCII letters lowercased; empty if the name is null or has no dot."""
    extension_expr = f"translate(substring_index({name_col}, '.', -1), '{ascii_uppercase}', '{ascii_lowercase}')"
    return expr(f"IF(contains({name_col}, '.'), {extension_expr}, '')")


def directory(path_col: str) -> Column:
    """Return the parent directory as non-empty segments joined by single slashes; empty for a bare file name."""
    return expr(
        rf"btrim(regexp_replace({_directory_prefix_sql(path_col)}, r'[/\\]+', '/'), '/')"
    )


def literal_directory(path_col: str) -> Column:
    """Return the unnormalized path up to and including its last separator; empty for a bare file name."""
    return expr(_directory_prefix_sql(path_col))


def depth(dir_col: str) -> Column:
    """Count the segments in a path normalized by `directory`."""
    return expr(f"IF({dir_col} = '', 0, size(split({dir_col}, '/')))")


def ancestors(dir_col: str) -> Column:
    """Return the ancestors of a path normalized by `directory`, from the top level down, including the path itself."""
    prefixes = f"transform(split({dir_col}, '/'), (piece, i) -> substring_index({dir_col}, '/', i + 1))"
    return expr(f"IF({dir_col} = '', array(), {prefixes})")


def common_ancestor(left_col: str, right_col: str) -> Column:
    """Return the longest common prefix, in whole segments, of two paths normalized by `directory`."""
    matches = (
        f"zip_with(split({left_col}, '/'), split({right_col}, '/'), (a, b) -> a <=> b)"
    )
    return expr(
        f"substring_index({left_col}, '/', CAST(array_position(array_append({matches}, false), false) - 1 AS INT))"
    )


def _directory_prefix_sql(path_col: str) -> str:
    file_name = f"substring_index(substring_index({path_col}, '/', -1), char(92), -1)"
    return f"left({path_col}, length({path_col}) - length({file_name}))"
