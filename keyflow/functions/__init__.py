"""Column expressions: JSON codec, tokenising, integer texts, formatting."""

from keyflow.functions.json_codec import (
    decode_json_string,
    decode_record,
    encode_record,
    nan_as_null,
    parse_document,
)
from keyflow.functions.numeric import int32_text, wrap_int32, wrapped_multiply
from keyflow.functions.text import tokenize

__all__ = [
    "decode_json_string",
    "decode_record",
    "encode_record",
    "int32_text",
    "nan_as_null",
    "parse_document",
    "tokenize",
    "wrap_int32",
    "wrapped_multiply",
]
