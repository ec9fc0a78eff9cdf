"""Due-date labels."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrun import config


def due_label(due: Column, as_of: _dt.date = config.AS_OF) -> Column:
    """'Atraso' when ``due`` is strictly before ``as_of``, else 'Pendente' (NULL dates included)."""
    return F.when(due < F.lit(as_of), F.lit(config.LATE)).otherwise(F.lit(config.PENDING))
