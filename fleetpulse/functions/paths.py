"""Expressions for file paths. All comparisons are exact, with no trimming or case folding."""

import fnmatch

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_replace, substring_index


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension. Leading dots are not extension separators."""
    return regexp_replace(file_name(path), r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")


def is_direct_child(path_col: str, folder: str) -> Column:
    """Check whether the path in `path_col` is directly inside `folder`, excluding subfolders."""
    return col(path_col) == concat(lit(folder.rstrip("/") + "/"), file_name(path_col))


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether the entire name matches a glob pattern."""
    regex = fnmatch.translate(pattern).removesuffix(r"\Z").removesuffix(r"\z")
    return name.rlike(rf"\A{regex}\z")
