"""The end-to-end marketing study, from raw logs to the payback table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallywell.operators.cohorts import HORIZON_DAYS
from tallywell.operators.profiling import duplicate_report, null_profile
from tallywell.plans.marketing import economics, profiles, spend
from tallywell.plans.marketing.logs import COSTS, LOGS
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore


def run_payback_study(
    inputs: Datasets,
    store: ResultStore,
    observation_date: date | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Write the study's tables and return the per-segment advertising payback table.

    The logs are parsed once, and all downstream steps read the stored tables.
    """
    raw = {log.name: inputs.read(log.name) for log in LOGS}
    typed = store.save_all(
        {
            **{log.name: partial(log.usable, raw[log.name]) for log in LOGS},
            **{
                f"{log.name}_quarantine": partial(log.rejected, raw[log.name])
                for log in LOGS
            },
            "null_profile": lambda: null_profile(raw),
            "duplicate_report": lambda: duplicate_report(raw),
            "spend_share": lambda: spend.spend_share(COSTS.typed(raw[COSTS.name])),
        }
    )
    visits, purchases, costs = (typed[log.name] for log in LOGS)

    users = profiles.with_acquisition_cost(
        profiles.user_profiles(visits, purchases), costs
    )
    users = store.save("user_profiles", users)
    cohort = economics.paid_cohort(users, observation_date, horizon)
    saved = store.save_all(
        {
            "economics_trend": lambda: economics.economics_trend(
                cohort, purchases, horizon
            ),
            "retention_trend": lambda: economics.retention_trend(
                cohort, visits, horizon
            ),
            "retention_curves": lambda: economics.retention_curves(
                cohort, visits, horizon
            ),
            "conversion_curves": lambda: economics.conversion_curves(
                cohort, purchases, horizon
            ),
            "ltv_roi_curves": lambda: economics.ltv_roi_curves(
                cohort, purchases, horizon
            ),
            "market_channel_roi": lambda: economics.market_channel_roi(
                cohort, purchases, horizon
            ),
            "payer_share": lambda: profiles.payer_share(users),
            "cac_by_channel": lambda: spend.cac_by_channel(users, costs),
            "spend_trend": lambda: spend.spend_trend(costs),
        }
    )
    curves = (
        saved[f"{name}_curves"] for name in ("ltv_roi", "conversion", "retention")
    )
    return store.save("payback", economics.payback_table(*curves, horizon))
