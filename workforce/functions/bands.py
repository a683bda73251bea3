"""Age bands used by the exploration report and the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels and their lower age bounds: Young under 30, Middle from 30 to 49,
# Senior from 50.
AGE_BAND_BOUNDS = (("Young", None), ("Middle", 30), ("Senior", 50))


def age_band(age="age", null_label: str | None = None, bands=AGE_BAND_BOUNDS) -> Column:
    """Label an age with its band.

    ``bands`` lists (label, lower bound) pairs in ascending order; the first
    band has no lower bound. A null age gets ``null_label``: null in the
    exploration report, ``Senior`` on the dashboard.
    """
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for i, (label, _) in enumerate(bands):
        upper = bands[i + 1][1] if i + 1 < len(bands) else None
        cond = a < F.lit(upper) if upper is not None else a.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(null_label).cast("string"))
