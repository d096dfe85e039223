"""Extract directories from '/'-separated file paths. Directory names always end in '/'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last '/', or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def enclosing_folders(path: Column) -> Column:
    """Return all ancestor directories, outermost first: '/a/b.txt' gives '/' and '/a/'."""
    depth = F.size(F.split(path, "/")) - 1
    slash = F.lit("/")
    ancestors = F.transform(
        F.sequence(F.lit(1), depth),
        lambda level: F.concat(
            F.call_function("substring_index", path, slash, level), slash
        ),
    )
    return F.when(depth > 0, ancestors).otherwise(F.array())


def folder_at_depth(path: Column, depth: int) -> Column:
    """Return the path's directory, truncated to `depth` levels below the root."""
    return F.regexp_extract(path, rf"\A/?(?:[^/]*/){{0,{depth}}}", 0)
