"""Business parameters and labels shared by the jobs.

Labels are the Portuguese values the ERP extracts and the stored tables carry;
they are part of the data contract and must match exactly.
"""

import datetime as _dt

from pyspark.sql import types as T

# The extraction day of the delivered extracts; every "late" label is relative to it.
AS_OF = _dt.date(2024, 8, 8)

# Look-back of the shortage-cause measures, in days before the as-of date (both ends count).
LOOKBACK_DAYS = 14

# Usable stock: class text must contain this token (case-sensitive) ...
FREE_STOCK_TOKEN = "Livre"
# ... and the storage location must not be one of these (exact text).
EXCLUDED_LOCATIONS = ("203", "230")

# Due-status labels: strictly before the as-of date is late, otherwise pending.
LATE = "Atraso"
PENDING = "Pendente"

# Routing step states, in rule order: closed or deleted, finished, in process, not started.
STEP_CLOSED = "Encerrado"
STEP_FINISHED = "Finalizado"
STEP_IN_PROCESS = "Em Processo"
STEP_NOT_STARTED = "Não Iniciado"
# Status token that marks a deleted routing step.
DELETED_TOKEN = "ELIM"

# Availability labels.
COVERED = "OK"
NOT_COVERED = "NOK"

# Receipt statuses of the two supply tiers and the label of uncovered lines.
TIER_ONE = "AvPed"
TIER_TWO = "AvTran"
NOT_INVOICED = "Não Faturado"

# Adjustment direction that marks a write-down.
WRITE_DOWN = "Negativo"

# Stock classes reported separately from free stock.
BLOCKED_CLASS = "Bloqueado"
QUALITY_CLASS = "Controle de Qualidade"

# Movement types of quality postings: block and release.
BLOCK_MOVEMENT = "344"
RELEASE_MOVEMENT = "343"

# Typed quantities: three decimal places, exact arithmetic (no float rounding flips a label).
NUMBER = T.DecimalType(18, 3)
# Sums and other aggregates of quantities.
TOTAL = T.DecimalType(38, 3)
