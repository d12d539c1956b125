"""Location enrichment: state code, union-territory flag, capital flag and
city tier.

All lookups match text exactly (case and spaces significant). The value
lists are business data and are spelled exactly as the warehouse expects
them, including its inconsistencies (``TIER-1`` next to ``Tier-2``,
``New Delhi`` counted as a union territory but given no state code).
Each lookup compiles to a literal map or ``IN`` list that Catalyst folds
into the generated code, so enrichment costs no join and no shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter codes of the 28 states and 8 union territories, in that order.
STATE_CODES = {
    "Andhra Pradesh": "AP",
    "Arunachal Pradesh": "AR",
    "Assam": "AS",
    "Bihar": "BR",
    "Chhattisgarh": "CG",
    "Goa": "GA",
    "Gujarat": "GJ",
    "Haryana": "HR",
    "Himachal Pradesh": "HP",
    "Jharkhand": "JH",
    "Karnataka": "KA",
    "Kerala": "KL",
    "Madhya Pradesh": "MP",
    "Maharashtra": "MH",
    "Manipur": "MN",
    "Meghalaya": "ML",
    "Mizoram": "MZ",
    "Nagaland": "NL",
    "Odisha": "OR",
    "Punjab": "PB",
    "Rajasthan": "RJ",
    "Sikkim": "SK",
    "Tamil Nadu": "TN",
    "Telangana": "TG",
    "Tripura": "TR",
    "Uttar Pradesh": "UP",
    "Uttarakhand": "UK",
    "West Bengal": "WB",
    "Andaman and Nicobar Islands": "AN",
    "Chandigarh": "CH",
    "Dadra and Nagar Haveli and Daman and Diu": "DN",
    "Delhi": "DL",
    "Jammu and Kashmir": "JK",
    "Ladakh": "LA",
    "Lakshadweep": "LD",
    "Puducherry": "PY",
}

# State names flagged as union territories (New Delhi included as a state name).
UNION_TERRITORIES = [
    "Andaman and Nicobar Islands",
    "Chandigarh",
    "Dadra and Nagar Haveli and Daman and Diu",
    "Delhi",
    "Jammu and Kashmir",
    "Ladakh",
    "Lakshadweep",
    "Puducherry",
    "New Delhi",
]

# (state, city) pairs that are capitals; spellings differ from STATE_CODES
# on purpose ("&" forms, "Bangalore").
CAPITAL_CITIES = [
    ("Andhra Pradesh", "Amaravati"),
    ("Arunachal Pradesh", "Itanagar"),
    ("Assam", "Dispur"),
    ("Bihar", "Patna"),
    ("Chhattisgarh", "Naya Raipur"),
    ("Goa", "Panaji"),
    ("Gujarat", "Gandhinagar"),
    ("Haryana", "Chandigarh"),
    ("Himachal Pradesh", "Shimla"),
    ("Jharkhand", "Ranchi"),
    ("Karnataka", "Bangalore"),
    ("Kerala", "Thiruvananthapuram"),
    ("Madhya Pradesh", "Bhopal"),
    ("Maharashtra", "Mumbai"),
    ("Manipur", "Imphal"),
    ("Meghalaya", "Shillong"),
    ("Mizoram", "Aizawl"),
    ("Nagaland", "Kohima"),
    ("Odisha", "Bhubaneswar"),
    ("Punjab", "Chandigarh"),
    ("Rajasthan", "Jaipur"),
    ("Sikkim", "Gangtok"),
    ("Tamil Nadu", "Chennai"),
    ("Telangana", "Hyderabad"),
    ("Tripura", "Agartala"),
    ("Uttar Pradesh", "Lucknow"),
    ("Uttarakhand", "Dehradun"),
    ("West Bengal", "Kolkata"),
    ("Andaman & Nicobar Islands", "Sri Vijaya Puram"),
    ("Chandigarh", "Chandigarh"),
    ("Dadra & Nagar Haveli and Daman & Diu", "Daman"),
    ("Delhi", "New Delhi"),
    ("Jammu and Kashmir", "Srinagar"),
    ("Jammu and Kashmir", "Jammu"),
    ("Ladakh", "Leh"),
    ("Lakshadweep", "Kavaratti"),
    ("Puducherry", "Puducherry"),
]

# City tiers; every other city, NULL included, is "Tier-3".
TIER_1_CITIES = ["Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata", "Pune", "Ahmedabad"]
TIER_2_CITIES = [
    "Jaipur", "Lucknow", "Kanpur", "Nagpur", "Indore", "Bhopal", "Patna", "Vadodara", "Coimbatore",
    "Ludhiana", "Agra", "Nashik", "Ranchi", "Meerut", "Raipur", "Guwahati", "Chandigarh",
]
TIER_1_LABEL = "TIER-1"
TIER_2_LABEL = "Tier-2"
TIER_3_LABEL = "Tier-3"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_code(state: Column | str) -> Column:
    """Two-letter code of a state name; NULL for any other text."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_CODES.items())])
    return F.try_element_at(lookup, _c(state))


def is_union_territory(state: Column | str) -> Column:
    """True for a union-territory name, false otherwise (NULL included)."""
    return F.coalesce(_c(state).isin(UNION_TERRITORIES), F.lit(False))


def is_capital(state: Column | str, city: Column | str) -> Column:
    """True when (state, city) is a capital pair, false otherwise."""
    pair = F.concat_ws("\u0000", _c(state), _c(city))
    both = _c(state).isNotNull() & _c(city).isNotNull()
    keys = [f"{s}\u0000{c}" for s, c in CAPITAL_CITIES]
    return F.coalesce(both & pair.isin(keys), F.lit(False))


def city_tier(city: Column | str) -> Column:
    """Tier label of a city name."""
    c = _c(city)
    return (F.when(c.isin(TIER_1_CITIES), F.lit(TIER_1_LABEL))
            .when(c.isin(TIER_2_CITIES), F.lit(TIER_2_LABEL))
            .otherwise(F.lit(TIER_3_LABEL)))
