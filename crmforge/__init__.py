"""crmforge: turn raw CRM exports of appointment-based businesses into clean, linked tables.

Exports are read as text, mapped and cleaned from a declarative source spec,
checked against rules, deduplicated, given stable ids and linked into 13
canonical entities, all as Spark DataFrame jobs.
"""
