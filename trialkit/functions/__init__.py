"""Column expressions: cleaning, parsing, keys and flags, all JVM-side."""
from trialkit.functions.flags import flag_equals
from trialkit.functions.keys import is_uuid, md5_uuid, surrogate_key
from trialkit.functions.numbers import lenient_double, lenient_int, lenient_long, number_to_text
from trialkit.functions.text import (blank_to_null, default_if_blank, join_list_or_text, leading_text,
                                     normalize_name, strip_ws, stripped_or_null, truncate_text)

__all__ = [
     "flag_equals", "is_uuid", "md5_uuid",
    "surrogate_key", "lenient_double", "lenient_int", "lenient_long", "number_to_text",
    "blank_to_null", "default_if_blank", "join_list_or_text", "leading_text", "normalize_name",
    "strip_ws", "stripped_or_null", "truncate_text",
]
