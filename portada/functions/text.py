"""Text-valued column expressions used by extraction and classification."""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category given to an article whose site rule finds no category element or attribute.
UNCATEGORISED = "Sin categoría"

# Characters kept by the training-text cleaner: ASCII letters, the Spanish accented vowels and
# eñe in both cases, and the plain space.  Java looks single letters up in a table, which is eight times
# as fast as ranges that stand beside letters with accents.
_NOT_KEPT = f"[^{ascii_letters}áéíóúñÁÉÍÓÚÑ ]"


def decode_page(content: Column) -> Column:
    """Strict UTF-8 decoding of page bytes: null when any byte sequence is invalid.

    Nothing else changes; a leading byte-order mark stays as U+FEFF and empty bytes give ''.
    """
    return F.try_validate_utf8(content.cast("string"))


def default_category(found: Column) -> Column:
    """The category a rule found, or ``Sin categoría`` when it found nothing.  '' stays ''."""
    return F.coalesce(found, F.lit(UNCATEGORISED))


def absolute_link(href: Column, base_url: Column) -> Column:
    """``href`` when it starts with the literal ``http``, else ``base_url`` glued in front.

    Plain concatenation, not URL resolution: ``//host/x`` and ``HTTP://...`` get the base too.
    """
    return F.when(href.startswith("http"), href).otherwise(F.concat(base_url, href))


def clean_text(titular: Column) -> Column:
    """Lower-case letters and spaces of a headline: the text the classifier sees.

    Spaces are neither trimmed nor collapsed; digits, punctuation, other accents, tabs and
    newlines are deleted.
    """
    return F.lower(F.regexp_replace(titular, _NOT_KEPT, ""))


def probability_string(probability: Column) -> Column:
    """Render a probability vector as ``[p0,p1,...]`` in class-index order."""
    return probability.cast("string")
