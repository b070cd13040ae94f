"""Text cleaning expressions shared by every job."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every character for which Python's str.isspace() holds: the white space
# that is stripped from both ends of a value.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell values that uploads use for "no value"; a cell exactly equal to one
# of them is read as null. The empty string is one of them.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def clean_text(c) -> Column:
    """Null becomes empty; otherwise the text without surrounding white space."""
    return F.coalesce(strip_ws(c), F.lit(""))


def null_tokens_to_null(c) -> Column:
    """A cell exactly equal to a null token becomes null; other text is kept as is."""
    col = _col(c)
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def safe_name(c, blank: str = "Unknown") -> Column:
    """File-system safe form of a value.

    The cleaned text, ``blank`` when that is empty, with every character that
    is not a letter, digit, '-' or '_' replaced by '_'.
    """
    text = clean_text(c)
    return F.when(text == "", F.lit(blank)).otherwise(
        F.regexp_replace(text, r"[^\p{L}\p{N}_-]", "_"))


def export_file_name(center_name, identifier, extension: str = "xlsx") -> Column:
    """``<center>__<identifier>.<extension>``, both parts made safe."""
    return F.concat(safe_name(center_name, "UnknownCenter"), F.lit("__"),
                    safe_name(identifier, "Unknown"), F.lit("." + extension))


def contains_literal_ci(text, needle) -> Column:
    """``needle`` occurs in ``text`` as a literal substring, ignoring case."""
    return F.instr(F.lower(_col(text)), F.lower(_col(needle))) > 0


def file_extension(file_name) -> Column:
    """Lower-cased text after the last dot of a file name; empty without a dot."""
    name = _col(file_name)
    return F.when(F.instr(name, ".") > 0,
                  F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
