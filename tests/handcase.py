"""A small hand-made CRM data set whose results were worked out by hand.

Every name, id, phone and email below is made up for the tests.
"""

from __future__ import annotations

from crmfunnel.schemas import raw_schema
from crmfunnel.sources.raw import RawTables

REPS = [("1", "rep1@example.test", "Rep Un"), ("2", "rep2@example.test", "Rep Deux"), ("3", "rep3@example.test", "Rep Trois")]
LEADS = [
    ("9", "Ana", "Lead", "33600000001", "a9@example.test", "2026-01-01 08:00:00", "Salon", "1"),
    ("10", "Bob", "Lead", "33600000001", "a10@example.test", "2026-01-01 08:00:00", "Salon", "99"),
    ("11", "Cid", "Lead", "33600000011", "a11@example.test", "2026-01-01 08:00:00", "Facebook", "2"),
    ("12", "Dee", "Lead", "33600000012", "a12@example.test", "2026-01-01 08:00:00", "Facebook", ""),
]
CALLS = [
    ("1", "9", "1", "rep1@example.test", "2026-01-05 09:00:00", "0", "no_answer", "2", "Relance"),
    ("2", "9", "1", "rep1@example.test", "2026-01-06 09:00:00", "300", "connected", "1", "Bienvenue"),
    ("3", "9", "1", "wrong@example.test", "2026-01-20 09:00:00", "-30", "connected", "2", "Relance"),
    ("4", "10", "2", "rep2@example.test", "2026-01-07 18:00:00", "100", "connected", "1", "Bienvenue"),
    ("5", "11", "2", "rep2@example.test", "2026-01-09 10:00:00", "0", "busy", "1", "Bienvenue"),
    ("6", "77", "1", "rep1@example.test", "2026-01-08 10:00:00", "0", "no_answer", "1", "Bienvenue"),
]
CONTRACTS = [
    ("100", "9", "1", "2026-01-10", "Produit A", "500", "actif"),
    ("101", "9", "1", "2026-01-12", "Produit A", "700", "actif"),
    ("102", "10", "1", "2026-01-07", "Produit B", "400", "en_attente"),
    ("103", "11", "2", "2026-01-08", "Produit B", "600", "actif"),
    ("104", "12", "2", "2026-01-15", "Produit C", "800", "annule"),
]


def hand_tables(spark) -> RawTables:
    return RawTables(
        commerciaux=spark.createDataFrame(REPS, raw_schema("commerciaux")),
        leads=spark.createDataFrame(LEADS, raw_schema("leads")),
        appels=spark.createDataFrame(CALLS, raw_schema("appels")),
        contrats=spark.createDataFrame(CONTRACTS, raw_schema("contrats")),
    )
