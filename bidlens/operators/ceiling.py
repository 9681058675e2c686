"""Current incentives of the service groups under an incentive ceiling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidlens.sources.schemas import BID, GRP


def ceiling_incentives(incentive_cell: DataFrame, ceiling_service: DataFrame, service_group: DataFrame) -> DataFrame:
    """Distinct (bid, group, incentive values, service codes) of cells whose
    group is under a ceiling, paired with each service-group row of the
    group. All joins are keyed on (bid, group); the ceiling list is a semi
    join, so its repeated rows never multiply cells.

    Each side is reduced to its distinct rows first (an aggregate combined
    map-side), so repeated cells or repeated group rows never multiply in
    the join. The pairs of two distinct sides are already distinct, so the
    join output is the result.
    """
    cells = incentive_cell.select(BID, GRP, "RCM_NCV_QY", "NCV_MIN_QY", "NCV_MAX_QY")
    under_ceiling = cells.join(ceiling_service.select(BID, GRP), on=[BID, GRP], how="left_semi").distinct()
    codes = service_group.select(BID, GRP, "MVM_DRC_CD", "SVC_TYP_CD", "SVC_FEA_TYP_CD").distinct()
    return under_ceiling.join(codes, on=[BID, GRP], how="inner")
