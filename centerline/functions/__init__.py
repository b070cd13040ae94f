"""Column expressions used across the jobs."""
from centerline.functions.numbers import (NUMBER_PATTERN, compact_number, percent_label, ratio,
                                          sum_money, to_count, to_number)
from centerline.functions.text import (NULL_TOKENS, WHITESPACE, clean_text, contains_literal_ci,
                                       export_file_name, file_extension, null_tokens_to_null,
                                       safe_name, strip_ws)
from centerline.functions.times import (day_label, minute_label, second_label, to_time,
                                        whole_days_between)

__all__ = [
    "NULL_TOKENS", "NUMBER_PATTERN", "WHITESPACE", "clean_text", "compact_number",
    "contains_literal_ci", "day_label", "export_file_name", "file_extension",
     "minute_label", "null_tokens_to_null",
    "percent_label", "ratio", "safe_name", "second_label", "strip_ws", "sum_money", "to_count",
    "to_number", "to_time", "whole_days_between",
]
