"""Tokens that stand for card numbers and ids outside the company."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def token(value: Column | str, secret: str, kind: str) -> Column:
    """The keyed hash (HMAC-SHA256) of ``kind`` and text ``value``; null stays null.

    Equal text gives equal tokens for one secret. Without the secret, trying all
    possible values finds none, which a plain hash of a card number would allow.
    The secret is part of the query plan, so plans and event logs of such a job are
    as confidential as the secret.
    """
    value = F.col(value) if isinstance(value, str) else value
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
