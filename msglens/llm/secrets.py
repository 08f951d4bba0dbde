"""Credentials in texts, told apart from widely copied examples by who else holds them.

Every text is searched for values assigned to a secret-like name, access-key ids and long
hexadecimal runs, and for other opaque tokens of mixed letters and digits. Each value's
fingerprint is then counted over the whole corpus by distinct owners and repositories. A value
that many owners hold is a copied example, such as a key from a manual; one that few hold is
taken for live. Opaque tokens are reported only where they look live.

Null and empty texts hold nothing. A null owner counts as one owner, so does a null repository.
Repeated rows are searched like any others and don't add owners. Spans count code points.
"""

from __future__ import annotations

import functools
import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from msglens.llm.tables import stored

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+_-]{20,}")
LEAST_ASSIGNED = 12

_FOUND = T.ArrayType(
    T.StructType()
    .add("kind", "string")
    .add("start", "integer")
    .add("end", "integer")
    .add("value_start", "integer")
    .add("fingerprint", "string")
)


def candidates(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the value itself, by start and kind."""
    found = [
        ("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED
    ]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(kind, *m.span(), m.start()) for m in pattern.finditer(text)]
    known = [(start, end) for _, start, end, _ in found]
    found += [
        ("opaque", *m.span(), m.start())
        for m in _OPAQUE.finditer(text)
        if _is_opaque(m[0]) and not any(m.start() < end and start < m.end() for start, end in known)
    ]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _is_opaque(token: str) -> bool:
    digits = sum(c.isdigit() for c in token)
    return digits >= 3 and len(set(token)) >= 12 and token.lower() != token != token.upper()


@F.arrow_udf(_FOUND)
def _find(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            [
                (kind, start, end, value, hashlib.sha256(text[value:end].encode()).hexdigest())
                for kind, start, end, value in candidates(text)
            ]
            for text in (t.as_py() or "" for t in texts)
        ],
        to_arrow_type(_FOUND),
    )


def find_secrets(
    docs: DataFrame, keep: list[str], owner: Column, repository: Column, text: str = "text", example_owners: int = 5
) -> DataFrame:
    """The columns ``keep`` of every row and ``secrets``, an array by start and kind.

    Each secret has ``kind``, ``start``, ``end``, ``value_start`` (where the value begins inside
    the span), ``owners``, ``repositories`` and ``live``: fewer than ``example_owners`` hold it.
    """
    found = stored(
        docs.select(
            *keep, owner.alias("_owner"), repository.alias("_repository"), _find(F.col(text)).alias("_found"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "secret-candidates",
    )
    spans = found.select("_row", "_owner", "_repository", F.explode("_found").alias("s"))
    holders = spans.groupBy(F.col("s.fingerprint").alias("fingerprint")).agg(
        F.count_distinct(F.struct("_owner")).alias("owners"), F.count_distinct(F.struct("_repository")).alias("repositories")
    )
    judged = (
        spans.select("_row", "s.*")
        .join(holders, "fingerprint")
        .withColumn("live", F.col("owners") < example_owners)
        .where((F.col("kind") != "opaque") | F.col("live"))
        .withColumn("_order", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
        .groupBy("_row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("start", "_order", "kind", "end", "value_start", "owners", "repositories", "live")
                )
            ).alias("_secrets")
        )
    )
    fields = ("kind", "start", "end", "value_start", "owners", "repositories", "live")
    listed = F.transform("_secrets", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return found.join(judged, "_row", "left").select(*keep, F.coalesce(listed, F.array()).alias("secrets"))


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts, secrets.to_pylist(), strict=True):
        text = text.as_py()
        if text is not None and spans:
            parts, at = [], 0
            for start, end in sorted((s["value_start"], s["end"]) for s in spans if s["live"]):
                if end > at:
                    parts += [text[at : max(at, start)], "[removed]" if start >= at else ""]
                    at = end
            text = "".join(parts) + text[at:]
        out.append(text)
    return pa.array(out, pa.string())


def mask_live(docs: DataFrame, secrets: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``docs`` with each live value in ``secrets`` replaced by a marker.

    Rows meet by equal ``keys``, nulls included. Rows of ``docs`` with the same keys must have the
    same text; add a hash of it where ids may repeat or be missing.
    """
    named = [F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)]
    live = secrets.where(F.exists("secrets", lambda s: s["live"])).select(*named, F.col("secrets").alias("_secrets"))
    live = live.dropDuplicates([f"_key{i}" for i in range(len(keys))])
    same = functools.reduce(Column.__and__, [docs[key].eqNullSafe(live[f"_key{i}"]) for i, key in enumerate(keys)])
    masked = F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(_mask(F.col(text), F.col("_secrets")))
    return docs.join(live, same, "left").withColumn(text, masked).select(*docs.columns)
