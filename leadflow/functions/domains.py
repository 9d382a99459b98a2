"""Fixed value domains and recodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 57 US state, district and territory postal codes accepted as a state.
STATE_CODES = (
    "AK AL AR AS AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UM UT VA VI VT WA WI WV WY"
).split()

# Lead delivery channels: answering service, in-house web form, and the
# historical codes of the billing extract.
DELIVERY_CODES = ("AF", "IH", "BB", "DT")

# Answer text of the answering service's CallType column.
YES_NO = {"Yes": True, "No": False}


def outside_domain(c: Column | str, domain) -> Column:
    """True for a non-null value outside ``domain`` (case-sensitive, no
    trimming); NULL values are never violations."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~x.isin(list(domain))


def remap(c: Column | str, mapping: dict) -> Column:
    """Recode exact values through ``mapping``; anything else becomes NULL."""
    x = F.col(c) if isinstance(c, str) else c
    out = None
    for key, value in mapping.items():
        out = (F.when(x == key, F.lit(value)) if out is None
               else out.when(x == key, F.lit(value)))
    return out
