"""Population estimates and weights that scale sample records up to their district's population."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.predicates import is_label
from almoner.functions.text import lowercase_columns
from almoner.model import scheme
from almoner.operators.aggregates import group_aggregate
from almoner.operators.frequencies import build_frequency_table
from almoner.operators.joins import with_group_aggregates
from almoner.operators.lookups import join_lookup
from almoner.operators.raking import compute_raking_weights
from almoner.operators.windows import grand_total
from almoner.plans.conditions import REASON


def district_populations(districts: DataFrame) -> DataFrame:
    """Parse ``population`` from labels like ``~120,340``, keep positive values and lowercase the district names."""
    digits = F.translate("estimated_real_beneficiaries", "~,", "")
    population = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("double"))
    parsed = districts.select(
        *lowercase_columns("district"),
        "approx_urban_pct",
        population.alias("population")
    )
    return parsed.where(F.col("population") > 0)


def real_population_estimates(register: DataFrame, districts: DataFrame) -> DataFrame:
    """Estimate the population per status and reason, using both statewide and per-district scaling factors."""
    keys = ["application_status", REASON]
    counts = group_aggregate(
        register, lowercase_columns("district", *keys), records=F.count("*")
    )
    with_totals = with_group_aggregates(
        counts, ["district"], district_records=F.sum("records")
    )
    weighted_count = (
        F.col("records") * F.zeroifnull("population") / F.col("district_records")
    )
    return group_aggregate(
        with_totals.join(district_populations(districts), "district", "left"),
        keys,
        records=F.sum("records"),
        flat_estimate=(F.sum("records") * F.lit(scheme.PEOPLE_PER_RECORD)).cast(
            "decimal(22,1)"
        ),
        district_weighted_estimate=F.sum(weighted_count),
    )


def raked_population_weights(
    register: DataFrame, districts: DataFrame, iterations: int = 25
) -> DataFrame:
    """Compute per-record raking weights that match each district's population and the statewide urban share."""
    cell_keys = ["district", "area_type"]
    records = register.where(is_label("area_type", scheme.URBAN, scheme.RURAL)).select(
        "record_id", *lowercase_columns(*cell_keys)
    )
    valid_districts = district_populations(districts).where(
        F.col("approx_urban_pct") <= 100
    )
    cells = _with_area_targets(
        build_frequency_table(records, *cell_keys).join(valid_districts, "district")
    )
    weights = compute_raking_weights(
        cells,
        "frequency",
        {"area_type": "area_target", "district": "population"},
        iterations,
    )
    return join_lookup(records, weights, cell_keys)


def _with_area_targets(cells: DataFrame) -> DataFrame:
    """Add the statewide population of each cell's area type, counting each district once regardless of its cells."""
    is_first_cell = F.col("area_type") == F.min("area_type").over(
        Window.partitionBy("district")
    )
    with_population = cells.withColumn(
        "people", F.when(is_first_cell, F.col("population"))
    )
    urban_pct = F.col("approx_urban_pct")
    urban, rural = (
        grand_total(F.col("people") * pct) / 100 for pct in (urban_pct, 100 - urban_pct)
    )
    return with_population.withColumn(
        "area_target",
        F.when(is_label("area_type", scheme.URBAN), urban).otherwise(rural),
    )
