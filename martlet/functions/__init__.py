"""Column-level helpers that stay inside Spark's generated code."""

from martlet.functions.columns import override, project, require
from martlet.functions.keys import NULL_TOKEN, surrogate_key
from martlet.functions.text import normal_city, words

__all__ = ["NULL_TOKEN", "surrogate_key", "project", "override", "require", "normal_city", "words"]
