"""Document fingerprints by winnowing, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Tokens of a gram, and grams of a window (a power of two): texts that share
#: GRAM + WINDOW - 1 tokens in a row share a fingerprint.
GRAM = 3
WINDOW = 8
#: Low bits of a selected value that hold its position; the rest is the hash.
POSITION_BITS = 30

# Thai, Lao, Tibetan, Burmese, Khmer, Tai, Japanese and Chinese put no spaces between words.
_UNSPACED = (
    r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19FF}\x{1A20}-\x{1AAF}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{A9E0}-\x{A9FF}\x{AA60}-\x{AADF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_TOKEN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]]++|\p{{N}}++|\S"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def winnow(text: Column) -> Column:
    """The selected grams of a text in order, as ``array<bigint>`` of hash and position.

    Tokens are runs of letters in lower case, runs of digits, and all other characters
    one by one, as are the letters of scripts without spaces.  What a token is depends
    on its own characters only, so a passage is found wherever it begins.  Every run of ``GRAM`` tokens is
    hashed, and each window of ``WINDOW`` grams selects its smallest hash, the
    rightmost of equal ones.  A shorter text is one gram or window.  Null and blank
    texts select nothing.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), F.lit(0))
    return _let(tokens, lambda t: F.when(F.size(t) == 0, F.array().cast("array<bigint>")).otherwise(_let(_grams(t), _window_minima)))


def _grams(tokens: Column) -> Column:
    """Hash and position of each gram; the smaller of two is that of the smaller hash, then of the later place."""
    last = F.greatest(F.size(tokens) - GRAM, F.lit(0))
    low = (1 << POSITION_BITS) - 1

    def gram(i: Column) -> Column:
        hashed = F.xxhash64(*(F.get(tokens, i + k) for k in range(GRAM)))
        return hashed.bitwiseAND(F.lit(~low)).bitwiseOR(F.lit(low) - i.cast("long"))

    return F.transform(F.sequence(F.lit(0), last), gram)


def _window_minima(grams: Column) -> Column:
    """Minima of all full windows: those of twice the width follow from two that overlap or touch."""
    windows = F.greatest(F.size(grams) - WINDOW + 1, F.lit(1))

    def doubled(values: Column, width: int) -> Column:
        if width == WINDOW:
            return F.array_distinct(F.slice(values, F.lit(1), windows))
        shifted = F.slice(values, F.lit(width + 1), F.size(values))
        return _let(F.zip_with(values, shifted, lambda a, b: F.least(a, b)), lambda v: doubled(v, 2 * width))

    return doubled(grams, 1)


def positions(selected: Column) -> Column:
    """The token positions of selected grams, from 0."""
    low = (1 << POSITION_BITS) - 1
    return F.transform(selected, lambda v: (F.lit(low) - v.bitwiseAND(F.lit(low))).cast("int"))


def hashes(selected: Column) -> Column:
    """The distinct hashes of selected grams."""
    return F.array_distinct(F.transform(selected, lambda v: F.shiftright(v, POSITION_BITS)))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two texts' ``hashes``, from 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(one, other))
    return _let(shared, lambda n: F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(n / (F.size(one) + F.size(other) - n)))


def as_text(selected: Column) -> Column:
    """Selected grams as text: ``hash@position`` in hexadecimal digits, parted by spaces."""
    low = (1 << POSITION_BITS) - 1
    mask = (1 << (64 - POSITION_BITS)) - 1
    one = lambda v: F.concat(
        F.lower(F.hex(F.shiftright(v, POSITION_BITS).bitwiseAND(F.lit(mask)))), F.lit("@"), F.lower(F.hex(F.lit(low) - v.bitwiseAND(F.lit(low))))
    )
    return F.array_join(F.transform(selected, one), " ")
