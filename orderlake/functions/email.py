"""Email addresses derived from a person's name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.draws import choice

# The three mail domains generated addresses use; reserved, so no address is anyone's.
EMAIL_DOMAINS = ["example.com", "example.org", "example.net"]


def email_local_part(name: Column) -> Column:
    """Name in lower case with every space (U+0020) turned into a dot."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("."))


def email_from_name(name: Column, seed: int, *identity: Column) -> Column:
    """``local part @ domain``, the domain drawn per row from the seed and ``identity``."""
    return F.concat(email_local_part(name), F.lit("@"),
                    choice(seed, "email_domain", EMAIL_DOMAINS, *identity))
