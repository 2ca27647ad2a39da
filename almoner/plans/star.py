"""Readers for the four typed star schema tables used by reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.model.tables import BENEFICIARIES, BUDGETS, DISTRICTS, INSTALLMENTS
from almoner.plans import loading
from almoner.session import map_concurrently
from almoner.sources.inputs import Inputs
from almoner.sources.scratch import checkpoint


def read_districts(inputs: Inputs) -> DataFrame:
    """Read the district dimension, or build it from staging if it has not been loaded."""
    loaded = inputs.loaded(DISTRICTS)
    return (
        loading.dim_district(loading.screen_districts(inputs.staged(DISTRICTS)))
        if loaded is None
        else loaded
    )


def read_budgets(inputs: Inputs) -> DataFrame:
    """Read the budget dimension, or build it from staging if it has not been loaded."""
    loaded = inputs.loaded(BUDGETS)
    return (
        loading.dim_budget(loading.screen_budgets(inputs.staged(BUDGETS)))
        if loaded is None
        else loaded
    )


def read_schedule(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Read the installment dimension and the budget dimension it references, building from staging if needed."""
    installments = inputs.loaded(INSTALLMENTS)
    budgets = read_budgets(inputs)
    if installments is None:
        installments = loading.dim_installment(
            loading.screen_installments(inputs.staged(INSTALLMENTS), budgets)
        )
    return installments, budgets


def screen_delivery(inputs: Inputs) -> DataFrame:
    """Validate the input directory's staged applicants against its district dimension."""
    return loading.screen_beneficiaries(
        inputs.loadable(BENEFICIARIES), read_districts(inputs)
    )


@dataclass(frozen=True)
class Star:
    """Star schema. Applicants reference districts and installments reference budgets; no key links the two pairs."""

    register: DataFrame
    districts: DataFrame
    installments: DataFrame
    budgets: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "Star":
        """Read the register and checkpoint its dimensions so they are validated once for all downstream reports."""
        dimensions = map_concurrently(
            inputs.spark, checkpoint, [read_districts(inputs), *read_schedule(inputs)]
        )
        return cls(inputs.register(), *dimensions)

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by warehouse table name."""
        return {
            BUDGETS.core_name: self.budgets,
            DISTRICTS.core_name: self.districts,
            INSTALLMENTS.core_name: self.installments,
            BENEFICIARIES.core_name: self.register,
        }
