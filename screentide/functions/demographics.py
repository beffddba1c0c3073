"""Expressions for age and gender, which the exports combine into one field such as `31-F`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from screentide.functions.expressions import literal, quoted

Bands = Sequence[tuple[int | None, str]]

# Maps raw gender values to canonical codes; H stands for "homme".
GENDER_CODES = {"m": "M", "H": "M", "f": "F"}

# Inclusive upper bound and published label of each band. "35-45 ans" starts at 36 despite its name.
AGE_BANDS: Bands = (
    (14, "moins de 15 ans"),
    (25, "15-25 ans"),
    (35, "26-35 ans"),
    (45, "35-45 ans"),
    (None, "plus de 45 ans"),
)

YOUNGEST, OLDEST = 1, 120

# SQL predicates for cleaned activity data.
PLAUSIBLE_AGE = f"age BETWEEN {YOUNGEST} AND {OLDEST}"
KNOWN_GENDER = "gender IN ('F', 'M')"
KNOWN_DEMOGRAPHICS = f"{KNOWN_GENDER} AND age IS NOT NULL"

_AGE_PATTERN = r"^\s*\+?([0-9]+)(?:\.[0-9]*)?\s*\z"


def extract_age(packed: str = "age_gender") -> Column:
    """Parse the number before the first dash, truncated to an int. Return null if invalid."""
    raw_age = f"substring_index({quoted(packed)}, '-', 1)"
    # Fast path: nearly all ages are plain digits and can be cast without the regex.
    return expr(f"""
        CASE
            WHEN octet_length({raw_age}) BETWEEN 1 AND 9
                AND trim(LEADING '0123456789' FROM {raw_age}) = '' THEN try_cast({raw_age} AS INT)
            ELSE try_cast(nullif(regexp_extract({raw_age}, r'{_AGE_PATTERN}', 1), '') AS INT)
        END""")


def extract_gender(packed: str = "age_gender") -> Column:
    """Return the second dash-separated field unchanged, or null if there is no dash."""
    col_sql = quoted(packed)
    raw_gender = f"substring_index(substring_index({col_sql}, '-', 2), '-', -1)"
    return expr(f"CASE WHEN contains({col_sql}, '-') THEN {raw_gender} END")


def normalise_gender(
    gender_col: str = "gender", codes: Mapping[str, str] = GENDER_CODES
) -> Column:
    """Map known gender values to canonical codes, leaving other values unchanged."""
    if not codes:
        return expr(quoted(gender_col))
    cases = " ".join(
        f"WHEN {literal(raw)} THEN {literal(code)}" for raw, code in codes.items()
    )
    return expr(f"CASE {quoted(gender_col)} {cases} ELSE {quoted(gender_col)} END")


def age_band(age: str = "age", bands: Bands = AGE_BANDS) -> Column:
    """Return the label of the first band whose upper bound is >= the age, or null for a null age."""
    cases = (
        f"WHEN {quoted(age)} {'IS NOT NULL' if max_age is None else f'<= {max_age}'} "
        f"THEN {literal(label)}"
        for max_age, label in bands
    )
    return expr(f"CASE {' '.join(cases)} END")
