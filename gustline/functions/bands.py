"""Generation bands of active power."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds in kW of the Medium, High and Exceptional bands; below the first is Low.
BAND_LIMITS = (200.0, 600.0, 1000.0)
BAND_NAMES = ("Low", "Medium", "High", "Exceptional")


def generation_band(power, limits=BAND_LIMITS, names=BAND_NAMES) -> Column:
    """Band a numeric power reading; null power gives a null band.

    Comparisons run on the value as given (a 32-bit float in the reports), so
    199.999999 rounds to 200 and lands in Medium.
    """
    value = F.col(power) if isinstance(power, str) else power

    def band(p: Column) -> Column:
        expr = F.when(p < limits[0], F.lit(names[0]))
        for lo, hi, name in zip(limits, list(limits[1:]) + [None], names[1:]):
            cond = p >= lo if hi is None else (p >= lo) & (p < hi)
            expr = expr.when(cond, F.lit(name))
        return expr

    # a one-element array, so that the reading is parsed once and not in each comparison
    return F.get(F.transform(F.array(value), band), F.lit(0))
