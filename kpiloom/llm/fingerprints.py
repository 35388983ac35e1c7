"""Document fingerprints from closed syncmers: anchors that two texts share wherever they share a passage.

A group of five words becomes an anchor if the smallest of its inner word pairs, by hash, is the
first or the last one. Only the group itself decides, never its surroundings or its place, so equal
passages give equal anchors in any two texts, and at least one in three neighbouring groups is one.

Everything is a column expression and stays in the JVM. Its work grows with the words of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of an anchor, and of the inner runs compared in it.
GROUP_WORDS, INNER_WORDS = 5, 2


def _given(value: str, name: str, body: str) -> str:
    """SQL of ``body`` with ``name`` bound to ``value``, which is computed once for all uses."""
    return f"transform(array({value}), {name} -> {body})[0]"


def anchors(text: str = "text") -> Column:
    """Anchors of a column of texts, as 32-bit hashes in the order of the text.

    Words are lower-cased and end at white space. A text without an anchor, since it has hardly more
    than five words, has one for all of its words. A text without words, or null, has none.
    """
    words = rf"regexp_extract_all(lower(coalesce(`{text}`, '')), '[^\\x20\\x09-\\x0D]+', 0)"
    inner = f"transform(words, (word, i) -> xxhash64({', '.join(['word', *(f'get(words, i + {k})' for k in range(1, INNER_WORDS))])}))"
    last = GROUP_WORDS - INNER_WORDS
    within = [f"get(pairs, i + {k})" for k in range(1, last)]
    edge = f"least(pair, get(pairs, i + {last})) <= least({', '.join(within)})"
    group = f"hash(pair, {', '.join(within)}, get(pairs, i + {last}))"
    chosen = f"filter(transform(pairs, (pair, i) -> if(i + {GROUP_WORDS} <= size(pairs) and {edge}, {group}, null)), a -> a is not null)"
    found = _given(inner, "pairs", _given(chosen, "found", "if(size(found) > 0 or size(pairs) = 0, found, array(hash(pairs)))"))
    return F.expr(_given(words, "words", found))


def fingerprint(found: str = "anchors") -> Column:
    """Anchors as text, eight hexadecimal digits for each."""
    return F.expr(f"array_join(transform(`{found}`, a -> lpad(hex(a & 4294967295), 8, '0')), '')")


def likeness(one: str, other: str) -> Column:
    """Share of the different anchors of two texts that both have; 1 if neither has any."""
    both, every = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(both / every)


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns ``anchors`` and ``fingerprint`` to ``docs``; each row counts by itself."""
    return docs.withColumn("anchors", anchors(text)).withColumn("fingerprint", fingerprint())
