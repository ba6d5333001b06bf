"""Raw table layouts, status vocabularies and text formats of the CRM exports.

Column names and status values are French because they are the data
contract of the exports.  Every raw column is a nullable string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw column order of each export, as delivered.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "commerciaux": ("id", "email", "nom"),
    "leads": (
        "lead_id",
        "prenom",
        "nom",
        "telephone",
        "email",
        "date_creation",
        "source",
        "commercial_assigne_id",
    ),
    "appels": (
        "appel_id",
        "lead_id",
        "commercial_id",
        "commercial_email",
        "date_appel",
        "duree_secondes",
        "statut",
        "campagne_id",
        "campagne_nom",
    ),
    "contrats": (
        "contrat_id",
        "lead_id",
        "commercial_id",
        "date_signature",
        "produit",
        "prime_annuelle",
        "statut",
    ),
    "leads_historique": ("modif_id", "lead_id", "date_modif", "source", "commercial_assigne_id"),
    "demandes_effacement": ("demande_id", "lead_id", "date_demande"),
}
# An earlier load of the contracts has the same layout.
RAW_COLUMNS["contrats_precedents"] = RAW_COLUMNS["contrats"]

# The tables that staging reads; dated changes, earlier loads and erasure requests have jobs of their own.
RAW_TABLES: tuple[str, ...] = ("commerciaux", "leads", "appels", "contrats")

# The column holding each raw table's own record id.
RECORD_ID: dict[str, str] = {
    "commerciaux": "id",
    "leads": "lead_id",
    "appels": "appel_id",
    "contrats": "contrat_id",
}


def raw_schema(table: str) -> T.StructType:
    """All-string schema of a raw table; raw data is never type-inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


# Accepted call outcomes.
CALL_STATUSES: tuple[str, ...] = (
    "connected",
    "no_answer",
    "busy",
    "messagerie",
    "faux_numero",
    "repondeur",
)
# Accepted contract states: active, cancelled, pending.
CONTRACT_STATUSES: tuple[str, ...] = ("actif", "annule", "en_attente")

CONNECTED = "connected"
ACTIVE = "actif"
CANCELLED = "annule"
# Call outcomes that count as an unsuccessful attempt ('busy' and
# 'faux_numero' deliberately do not).
UNSUCCESSFUL_STATUSES: tuple[str, ...] = ("no_answer", "messagerie", "repondeur")

# Whole-text formats; `\z` anchors at the very end so a final line break fails.
DIGITS_PATTERN = r"^[0-9]+\z"
PREMIUM_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
PHONE_PATTERN = r"^[0-9]{11}\z"
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Money keeps cents exactly; sums widen to 28 digits.
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
PCT = T.DecimalType(10, 2)
ID = T.LongType()
