"""Replace personal data by keyed pseudonyms that stay equal wherever the originals were equal."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions.parsing import is_blank
from crmfunnel.sources.raw import RawTables

PERSONAL_COLUMNS = {
    "commerciaux": ("email", "nom"),
    "leads": ("prenom", "nom", "telephone", "email"),
    "appels": ("commercial_email",),
    "contrats": (),
}
_HASH_BLOCK = 64


def keyed_hash(keys: DataFrame, text: Column) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal, under the padded keys in the one row of ``keys``."""
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymise(raw: RawTables, secret: bytes) -> RawTables:
    """The four raw tables with every non-empty personal cell replaced by a pseudonym.

    Equal texts get equal pseudonyms in all columns and tables, so joins and
    duplicate searches still work; case, accents and white space count.  The
    pseudonyms cannot be recomputed without the secret.  The secret enters
    the plan as data, not as a literal, so plans and event logs do not show it.
    NULL, '' and all other columns stay as they are.
    """
    key = (secret if len(secret) <= _HASH_BLOCK else hashlib.sha256(secret).digest()).ljust(_HASH_BLOCK, b"\0")
    pads = tuple(bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C))
    keys = raw.leads.sparkSession.createDataFrame([pads], "inner binary, outer binary")

    def masked(table: str, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.when(is_blank(c), F.col(c)).otherwise(keyed_hash(keys, F.col(c))) for c in PERSONAL_COLUMNS[table]})

    return RawTables(**{table: masked(table, df) if PERSONAL_COLUMNS[table] else df for table, df in raw.as_dict().items()})
