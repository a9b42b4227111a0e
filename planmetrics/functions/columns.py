"""Column expressions shared by every table operation.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions stay inside whole-stage code generation and are
evaluated on the executors next to the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reference date for ages. Ages are computed in calendar years from the
# year of this date; pass ``as_of=None`` to use the session's current date.
DEFAULT_AS_OF = _dt.date(2024, 1, 1)

# The three contract types the indicators count, as written in the source data.
CORPORATE_LABEL = "COLETIVO EMPRESARIAL"
INDIVIDUAL_LABEL = "INDIVIDUAL OU FAMILIAR"
# Both spellings of the affinity-group label occur; the accented one is also the
# name used for the third slice of the contract-mix pie.
AFFINITY_LABELS = ("COLETIVO POR ADESAO", "COLETIVO POR ADESÃO")
AFFINITY_DISPLAY_LABEL = "COLETIVO POR ADESÃO"

# Age band limits of the demographic indicators (both ends inclusive).
YOUNG_MAX_AGE = 15
ELDERLY_MIN_AGE = 60
WORKING_MIN_AGE = 15
WORKING_MAX_AGE = 59

_DIGITS_ONLY = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_code(c: str | Column) -> Column:
    """Text without surrounding spaces read as a decimal integer, else null.

    Only plain ASCII digits are accepted: signs, decimal points, inner spaces,
    letters and values beyond the ``int`` range all give null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(_DIGITS_ONLY), text.try_cast("int"))


def operator_code(c: str | Column = "cd_operadora") -> Column:
    """Operator code as an integer: ``'003695'``, ``'3695'`` and ``' 3695 '`` give 3695."""
    return parse_code(c)


def birth_year(c: str | Column = "dt_nascimento") -> Column:
    """Birth year from the birth field; dates and any non-integer text give null."""
    return parse_code(c)


def as_of_date(as_of: _dt.date | str | None = DEFAULT_AS_OF) -> Column:
    """The reference date as a ``date`` column; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))


def as_of_year(as_of: _dt.date | str | None = DEFAULT_AS_OF) -> Column:
    """Year of the reference date; Catalyst folds it to a literal."""
    return F.year(as_of_date(as_of))


def age_in_years(birth: Column, year: Column) -> Column:
    """Reference year minus birth year, ignoring birthdays and never clamped."""
    return year - birth


def age(c: str | Column = "dt_nascimento", as_of: _dt.date | str | None = DEFAULT_AS_OF) -> Column:
    """Age in calendar years straight from the raw birth field."""
    return age_in_years(birth_year(c), as_of_year(as_of))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100``, divided first; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(100)


def is_cancelled(c: str | Column = "cd_bene_motiv_cancelamento") -> Column:
    """True when a cancellation reason is present; a lone space counts as a reason."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & (x != F.lit("")), F.lit(False))


def is_active(c: str | Column = "cd_bene_motiv_cancelamento") -> Column:
    """True when the cancellation field is null or the empty string."""
    return ~is_cancelled(c)


def clean_sex(c: str | Column = "tp_sexo") -> Column:
    """``F`` or ``M`` after trimming and upper-casing, else null."""
    s = F.upper(F.trim(_col(c)))
    return F.when(s.isin("F", "M"), s)


def young(age_col: Column, young_max: int = YOUNG_MAX_AGE) -> Column:
    return age_col <= F.lit(young_max)


def elderly(age_col: Column) -> Column:
    return age_col >= F.lit(ELDERLY_MIN_AGE)


def working_age(age_col: Column) -> Column:
    return age_col.between(WORKING_MIN_AGE, WORKING_MAX_AGE)


# Accented capitals and the letters they reduce to when labels are canonicalised.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"
# UTF-8 text of 'Ã' mis-decoded as Windows-1252, as found in some provider files.
_MISDECODED_A_TILDE = "Ãƒ"


def canonical_contract_text(c: str | Column = "de_tipo_contratacao") -> Column:
    """Contract label repaired for encoding, trimmed, upper-cased and stripped of accents."""
    repaired = F.replace(_col(c), F.lit(_MISDECODED_A_TILDE), F.lit("Ã"))
    return F.translate(F.upper(F.trim(repaired)), _ACCENTED, _PLAIN)


def contract_category(c: str | Column = "de_tipo_contratacao") -> Column:
    """``corporate``, ``individual``, ``affinity`` or ``other`` for a raw contract label."""
    t = canonical_contract_text(c)
    return (
        F.when(t == F.lit(CORPORATE_LABEL), F.lit("corporate"))
        .when(t == F.lit(INDIVIDUAL_LABEL), F.lit("individual"))
        .when(t == F.lit("COLETIVO POR ADESAO"), F.lit("affinity"))
        .otherwise(F.lit("other"))
    )


def month_start(ref_month: str | Column = "ref_month") -> Column:
    """First day of a ``YYYYMM`` month as a date."""
    m = _col(ref_month)
    return F.make_date((m / 100).cast("int"), (m % 100).cast("int"), F.lit(1))


def next_month_start(ref_month: str | Column = "ref_month") -> Column:
    """First day of the month after a ``YYYYMM`` month."""
    return F.add_months(month_start(ref_month), 1)


def shift_month(ref_month: int, months: int) -> int:
    """``YYYYMM`` arithmetic on the driver, for parameters such as the previous month."""
    y, m = divmod(ref_month, 100)
    total = y * 12 + (m - 1) + months
    return (total // 12) * 100 + total % 12 + 1


_MICROS_PER_DAY = 86_400 * 1_000_000


def micros_since(ts: str | Column, day: Column) -> Column:
    """Microseconds from 00:00 UTC of ``day`` to the instant ``ts``; time-zone independent."""
    return F.unix_micros(_col(ts)) - F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)


def whole_days_since(ts: str | Column, day: Column) -> Column:
    """Whole days (floored) from 00:00 UTC of ``day`` to the instant ``ts``."""
    return F.floor(micros_since(ts, day) / F.lit(_MICROS_PER_DAY)).cast("int")
