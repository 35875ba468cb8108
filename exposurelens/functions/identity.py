"""Stable identities as Column expressions (SHA-256 hex of UTF-8 text).

* asset: ``aid_`` + 16 hex digits of the MAC (upper-cased, no ``:``/``-``),
  else the lower-cased host name, else the IP; empty text counts as missing.
* exposure: ``exp_`` + 32 hex digits of ``office|asset|ip|port|protocol|class``;
  a missing port hashes as the empty string.
* dedupe key: 32 hex digits of the exposure text plus ``|product``.
* event: ``evt_`` + 32 hex digits of where the observation came from (office,
  scanner, run, file hash, position), so re-reading a file yields the same IDs
  and a retried or replayed batch appends nothing new.
* current-state row: 36-character hash of the business key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def _present(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def sha_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def asset_identity(mac: Column, hostname: Column, ip: Column) -> Column:
    """The text an asset ID is hashed from, or NULL when nothing identifies the asset."""
    mac_key = F.translate(F.upper(_present(mac)), ":-", "")
    return F.coalesce(F.when(_present(mac).isNotNull(), mac_key),
                      F.lower(_present(hostname)), _present(ip))


def asset_id(mac: Column, hostname: Column, ip: Column) -> Column:
    identity = asset_identity(mac, hostname, ip)
    return F.when(identity.isNotNull(),
                  F.concat(F.lit("aid_"), F.substring(sha_hex(identity), 1, 16)))


def _exposure_text(office: Column, asset: Column, ip: Column, port: Column, protocol: Column,
                   exposure_class: Column) -> Column:
    return F.concat_ws("|", _text(office), _text(asset), _text(ip), _text(port), _text(protocol),
                       _text(exposure_class))


def exposure_id(office: Column, asset: Column, ip: Column, port: Column, protocol: Column,
                exposure_class: Column) -> Column:
    text = _exposure_text(office, asset, ip, port, protocol, exposure_class)
    return F.concat(F.lit("exp_"), F.substring(sha_hex(text), 1, 32))


def dedupe_key(office: Column, asset: Column, ip: Column, port: Column, protocol: Column,
               exposure_class: Column, product: Column) -> Column:
    text = F.concat_ws("|", _exposure_text(office, asset, ip, port, protocol, exposure_class),
                       _text(product))
    return F.substring(sha_hex(text), 1, 32)


def event_id(*origin: Column) -> Column:
    text = F.concat_ws("|", *[_text(c) for c in origin])
    return F.concat(F.lit("evt_"), F.substring(sha_hex(text), 1, 32))


def current_row_id(office: Column, exposure: Column) -> Column:
    digest = sha_hex(F.concat_ws("|", _text(office), _text(exposure)))
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                       F.substring(digest, 21, 12))
