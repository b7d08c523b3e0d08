"""Revenue rollups over the employee hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.graph import compute_hierarchy_totals
from starmart.operators.integrity import flag_orphans
from starmart.operators.keysets import KeySet
from starmart.plans.measures import REVENUE
from starmart.plans.views import FactView


def employee_hierarchy_revenue(employees: DataFrame, sales: FactView) -> DataFrame:
    """Compute each employee's hierarchy depth, own revenue, and the size and revenue of their whole team.

    `employees` has `employee_id` and `manager_id`. An orphaned `manager_id` is treated as null. Depth is null
    for reporting chains that lead into a cycle, and each employee is still counted once per team.
    """
    revenue = sales.totals(["employee_key"], {"own": REVENUE}).withColumnRenamed(
        "employee_key", "employee_id"
    )
    nodes = (
        flag_orphans(
            employees,
            "manager_id",
            KeySet(employees.select("employee_id")),
            "manager_is_unknown",
        )
        .join(revenue, "employee_id", "left")
        .selectExpr(
            "employee_id AS node",
            "if(manager_is_unknown, NULL, manager_id) AS parent",
            "coalesce(own, 0) AS value",
        )
    )
    return compute_hierarchy_totals(nodes).selectExpr(
        "node AS employee_id",
        "parent AS manager_id",
        "depth",
        "team_size",
        "value AS own_revenue",
        "team_total AS team_revenue",
    )
