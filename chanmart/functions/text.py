"""Message text measures, buckets and topic flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a message's topic, matched ignoring case and without word boundaries.
TOPICS = {
    "contains_medical_content": ("medic", "drug", "pharma"),
    "contains_purchase_intent": ("order", "buy", "purchase"),
    "contains_delivery_content": ("delivery", "ship", "deliver"),
}


def message_length(text: Column) -> Column:
    """Number of Unicode code points; white space counts and NULL text has length 0."""
    return F.coalesce(F.length(text), F.lit(0)).cast("int")


def word_count(text: Column) -> Column:
    """Pieces of the text split on the single space U+0020.

    k spaces give k + 1 pieces, so doubled, leading and trailing spaces add words while
    newlines and tabs separate nothing. NULL text counts 0 words; empty text gives NULL, which
    averages then skip.
    """
    return (
        F.when(text.isNull(), F.lit(0))
        .when(text != "", F.size(F.split(text, " ", -1)))
        .cast("int")
    )


def has_text(text: Column) -> Column:
    """True when the text is neither NULL nor empty; never NULL. Blank text has text."""
    return F.coalesce(text != "", F.lit(False))


def message_type(has_media: Column, media_type: Column, text: Column) -> Column:
    """'media' when flagged and typed, else 'text' when there is text, else 'other'."""
    return (
        F.when(F.coalesce(has_media, F.lit(False)) & media_type.isNotNull(), F.lit("media"))
        .when(has_text(text), F.lit("text"))
        .otherwise(F.lit("other"))
    )


def length_category(n: Column) -> Column:
    """Bucket of a character count: over 100 long, over 50 medium, over 0 short, else empty."""
    return (
        F.when(n > 100, F.lit("long"))
        .when(n > 50, F.lit("medium"))
        .when(n > 0, F.lit("short"))
        .otherwise(F.lit("empty"))
    )


def detail_level(n: Column) -> Column:
    """Bucket of a word count: over 20 detailed, over 10 moderate, over 0 brief, else (NULL too) empty."""
    return (
        F.when(n > 20, F.lit("detailed"))
        .when(n > 10, F.lit("moderate"))
        .when(n > 0, F.lit("brief"))
        .otherwise(F.lit("empty"))
    )


def contains_any(text: Column, needles) -> Column:
    """True when the lower-cased text contains any needle; FALSE (not NULL) on NULL text."""
    lowered = F.lower(text)
    hit = None
    for needle in needles:
        term = lowered.contains(needle.lower())
        hit = term if hit is None else (hit | term)
    return F.coalesce(hit, F.lit(False))


def topic_flags(text: Column) -> list[Column]:
    """The three topic flag columns, named as in the message fact."""
    return [contains_any(text, needles).alias(name) for name, needles in TOPICS.items()]


def like_pattern_for_spark(query: str) -> str:
    """Turn a substring query into a Spark LIKE pattern with the backslash as escape.

    The query is not escaped: '%' and '_' stay wildcards. A backslash makes the next
    character literal, whatever it is; Spark only accepts an escape before '%', '_' or
    another backslash, so the backslash before any other character is dropped, which keeps
    that character literal. The query is wrapped in '%' on both sides.
    """
    pattern = "%" + query + "%"
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        if ch == "\\":
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)
