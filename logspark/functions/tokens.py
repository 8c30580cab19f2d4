"""Column expressions for cleaning log messages into token arrays.

Everything here is a native Spark expression (regex, higher-order array
functions) evaluated in the JVM, with no Python on the data path.

Cleaned tokens are never empty and never contain a space, so a token array
and its space-joined text determine each other; grouping and distinct run on
the text, which hashes and sorts faster than an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed by the tokenizer (the common search-engine
# default list of 33 words).
ENGLISH_STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in",
    "into", "is", "it", "no", "not", "of", "on", "or", "such", "that", "the",
    "their", "then", "there", "these", "they", "this", "to", "was", "will", "with",
]

# Word tokens: each Han character alone, or a run of letters, digits and '_'
# that continues across one '.', ''' or ':' between two letters, or one '.',
# ',' or ''' between two digits.  Java regex syntax; the
# quick tests for ASCII come before those by script, and nothing is tried twice.
_WORD = r"[A-Za-z0-9_[\p{L}\p{N}&&[^\p{IsHan}]]]"
TOKEN_PATTERN = (
    _WORD + r"++(?:(?:(?<=\p{L})[.':](?=\p{L})|(?<=\p{N})[.,'](?=\p{N}))"
    + _WORD + r"++)*+|[\x{80}-\x{10FFFF}&&\p{IsHan}]"
)

# Leading segment code of the log store, e.g. KQNMRT-418-OPS-CL-SEV3.
SEGMENT_PATTERN = r"[A-Z]{6}-[0-9]{3}-[A-Z]{3}-CL-SEV[0-9]+"

# Noise rules: a token matching any of these carries no template meaning.
NUMBER_RE = r"^[0-9.,]*$"
HEX_RE = r"^[0-9a-fA-Fx]*$"
IPV4_RE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
SIZE_RE = r"^[0-9kmgb.]*$"
SIZE_UNIT_ONLY_RE = r"^[kmgb]*$"
# The four value rules as one pattern (one regex pass per token instead of
# four); the size rule's "not only units" is a look-ahead.
VALUE_NOISE_RE = (r"^(?:[0-9.,]*|[0-9a-fA-Fx]*|[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
                  r"|(?![kmgb]*$)[0-9kmgb.]*)$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(message, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Lower-cased word tokens of ``message`` in order, stop words removed.

    Null stays null; a message without words gives an empty array.
    """
    raw = F.regexp_extract_all(F.lower(_col(message)), F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return raw
    return F.filter(raw, lambda t: ~t.isin(list(stop_words)))


def is_number(token) -> Column:
    return _col(token).rlike(NUMBER_RE)


def is_hex(token) -> Column:
    return _col(token).rlike(HEX_RE)


def is_ipv4(token) -> Column:
    return _col(token).rlike(IPV4_RE)


def is_size(token) -> Column:
    t = _col(token)
    return t.rlike(SIZE_RE) & ~t.rlike(SIZE_UNIT_ONLY_RE)


def has_underscore(token) -> Column:
    return F.instr(_col(token), "_") > 0


def is_noise(token, drop_underscore: bool = True) -> Column:
    """True when a noise rule drops ``token``."""
    cond = _col(token).rlike(VALUE_NOISE_RE)
    if drop_underscore:
        cond = cond | has_underscore(token)
    return cond


def trim_numeric_tail(token) -> Column:
    """Cut a token after its last character outside [0-9.,].

    When that character is the first one, the first two characters stay
    (``sda1`` -> ``sda``, ``v66`` -> ``v6``, ``v6`` -> ``v6``).
    """
    t = _col(token)
    head = F.rtrim(t, F.lit("0123456789.,"))
    return F.when(F.length(head) == 1, F.substring(t, 1, 2)).otherwise(head)


def remove_noise(tokens, drop_underscore: bool = True) -> Column:
    return F.filter(_col(tokens), lambda t: ~is_noise(t, drop_underscore))


def segment_pieces(message) -> Column:
    return F.split(_col(message), "[; ]", -1)


def has_segment(message, pattern: str = SEGMENT_PATTERN) -> Column:
    """Whether the first ';'/' '-separated piece is a whole segment code."""
    return F.coalesce(F.get(segment_pieces(message), 0).rlike(f"^(?:{pattern})$"), F.lit(False))


def strip_segment(message, pattern: str = SEGMENT_PATTERN) -> Column:
    """Drop a leading segment code; then ';' and ' ' each become one space.

    A message that does not start with a segment code is returned unchanged.
    """
    m = _col(message)
    pieces = segment_pieces(m)
    return F.when(has_segment(m, pattern),
                  F.array_join(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), " ")
                  ).otherwise(m)


def clean_tokens(message, stop_words=ENGLISH_STOP_WORDS, drop_underscore: bool = True,
                 trim_tail: bool = True, strip_segment_code: bool = True,
                 pattern: str = SEGMENT_PATTERN) -> Column:
    """The cleaned token array of a log message.

    Segment code stripped, tokenized, noise tokens dropped (order kept), and
    the numeric tail of every kept token trimmed.
    """
    text = strip_segment(message, pattern) if strip_segment_code else _col(message)
    kept = remove_noise(tokenize(text, stop_words), drop_underscore)
    return F.transform(kept, trim_numeric_tail) if trim_tail else kept


def dictionary_tokens(message, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens that enter the term dictionary: no segment stripping, number,
    hex, IPv4 and size tokens dropped, '_' tokens kept, tails not trimmed."""
    return remove_noise(tokenize(message, stop_words), drop_underscore=False)


def feature_tokens(feature) -> Column:
    """Signature text split on single spaces, empty pieces dropped."""
    return F.filter(F.split(_col(feature), " ", -1), lambda t: t != "")


def join_tokens(tokens) -> Column:
    return F.array_join(_col(tokens), " ")


def split_tokens(text) -> Column:
    """Inverse of ``join_tokens`` for cleaned tokens."""
    return F.split(_col(text), " ", -1)
