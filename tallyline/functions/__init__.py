"""Column expressions: tokenizing, line cleaning, number checks, dates, rendering."""

from tallyline.functions.dates import normalized_day
from tallyline.functions.tokens import token_number, tokenize

__all__ = [
    "normalized_day",
    "token_number",
    "tokenize",
]
