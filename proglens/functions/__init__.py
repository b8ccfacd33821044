"""Column expressions shared by the operators."""

from proglens.functions.codes import (
    clean_code, collapse_spaces, el_flag, parse_grade, rate_bp, title_words,
)

__all__ = ["clean_code", "collapse_spaces", "el_flag", "parse_grade", "rate_bp", "title_words"]
