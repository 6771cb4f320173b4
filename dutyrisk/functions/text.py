"""Text rules: serial keys, style codes, word capitalisation, staff names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at the beginning of the text or after any character that is
# neither a letter nor a digit; splitting after each such character and
# capitalising every piece reproduces that rule with native expressions.
_WORD_SPLIT = r"(?<=[^\p{L}\p{N}])"
_REST = 2147483647


def title_words(col: Column) -> Column:
    """Lower-case the text, then upper-case each letter that starts a word.

    Unlike ``F.initcap``, punctuation also starts a word (``ann.lee`` gives
    ``Ann.Lee``) and inner spaces are kept as they are.
    """
    pieces = F.split(F.lower(col), _WORD_SPLIT)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, _REST))
    )
    return F.array_join(capped, "")


def serial_key(col: Column) -> Column:
    """Join key of a dispatch serial: every lower-case ``s`` removed; NULL when blank."""
    key = F.replace(col, F.lit("s"), F.lit(""))
    return F.when(key != "", key)


def serial_display(key: Column) -> Column:
    """Display form of a serial used on claims: ``s`` followed by the key."""
    return F.concat(F.lit("s"), key)


def remove_spaces(col: Column) -> Column:
    return F.replace(col, F.lit(" "), F.lit(""))


def resolve_style_code(
    factory_code: Column, po_code: Column, stylenum: Column, color: Column
) -> Column:
    """Style code of a PO line: factory code, else PO code, else style number and colour.

    The factory code is trimmed, upper-cased and stripped of spaces; the PO
    code is trimmed and stripped of spaces; otherwise the style number (spaces
    to hyphens) is followed by the trimmed colour. The last two are
    upper-cased. Blank codes fall through; a NULL colour gives NULL.
    """
    hyphened = F.replace(F.trim(stylenum), F.lit(" "), F.lit("-"))
    given = F.filter(F.array(remove_spaces(factory_code), remove_spaces(po_code)), lambda code: code != "")
    return F.upper(F.coalesce(F.get(given, F.lit(0)), F.concat(hyphened, F.trim(color))))


def _lookup(pairs: Sequence[tuple[str, str]], key: Column) -> Column | None:
    if not pairs:
        return None
    mapping = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return F.try_element_at(mapping, key)


def canonical_staff_name(
    col: Column,
    aliases: Sequence[tuple[str, str]] = (),
    trimmed_aliases: Sequence[tuple[str, str]] = (),
) -> Column:
    """Canonical staff name from a login or e-mail address.

    The text before the first ``@`` is title-cased word by word. An alias
    replaces it when it is a key of ``aliases``, or when its trimmed form is a
    key of ``trimmed_aliases``; otherwise ``a.b`` becomes ``A B`` and any third
    dotted part is dropped.
    """
    local = F.split_part(col, F.lit("@"), F.lit(1))
    t = title_words(local)
    dotted = F.when(
        t.contains("."),
        F.concat(
            F.split_part(t, F.lit("."), F.lit(1)),
            F.lit(" "),
            F.split_part(t, F.lit("."), F.lit(2)),
        ),
    ).otherwise(t)
    out = dotted
    alias_trimmed = _lookup(trimmed_aliases, title_words(F.trim(local)))
    if alias_trimmed is not None:
        out = F.coalesce(alias_trimmed, out)
    alias = _lookup(aliases, t)
    if alias is not None:
        out = F.coalesce(alias, out)
    return out
