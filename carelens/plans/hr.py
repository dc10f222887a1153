"""Relational reporting over the HR schema (employees, departments, jobs).

Departments and jobs are small dimension tables; Spark broadcasts them by
its size estimate.  Arg-min / arg-max groups keep every tied group by
joining a one-row extreme instead of ranking on one partition.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import EXACT
from carelens.operators.hierarchy import totals_below
from carelens.operators.relational import ties_at_extreme
from carelens.sources.tables import Tables

# Salary grade ladder: (grade, lowest, highest), bounds inclusive; every
# other salary, including NULL and values between the integer bounds, is 'J'.
SALARY_GRADES = [
    ("A", 2000, 4000), ("B", 4001, 6000), ("C", 6001, 8000), ("D", 8001, 10000),
    ("E", 10001, 12000), ("F", 12001, 14000), ("G", 14001, 16000), ("H", 16001, 18000),
    ("I", 18001, 20000),
]
FALLBACK_GRADE = "J"


def annual_compensation(t: Tables) -> DataFrame:
    e = t.employees
    pay = e.salary * F.lit(12) * (F.lit(1) + F.coalesce(e.commission_pct, F.lit(0)))
    return e.select("employee_id",
                    F.concat(e.first_name, F.lit(" "), e.last_name).alias("full_name"),
                    pay.cast("decimal(18,2)").alias("annual_total"))


def salary_grades(t: Tables) -> DataFrame:
    e = t.employees
    grade = None
    for name, low, high in SALARY_GRADES:
        cond = e.salary.between(F.lit(low), F.lit(high))
        grade = F.when(cond, F.lit(name)) if grade is None else grade.when(cond, F.lit(name))
    return e.select("employee_id", "last_name", grade.otherwise(F.lit(FALLBACK_GRADE)).alias("grade"))


def employee_details_view(t: Tables) -> DataFrame:
    e, j, d = t.employees, t.jobs, t.departments
    return (e.join(j.select("job_id", "job_title"), "job_id", "left")
             .join(d.select("department_id", "department_name", "location_id", "city",
                            "state_province", "country_name", "region_name"),
                   "department_id", "left")
             .select("employee_id", "first_name", "last_name", "salary", "commission_pct",
                     "job_id", "job_title", "department_id", "department_name", "location_id",
                     "city", "state_province", "country_name", "region_name"))


def manager_hierarchy(t: Tables) -> DataFrame:
    e = t.employees.alias("e")
    m = t.employees.select(F.col("employee_id").alias("m_id"),
                           F.col("last_name").alias("manager_last_name"))
    return (e.join(m, F.col("e.manager_id") == F.col("m_id"), "left")
             .select("e.employee_id", "e.last_name", "e.manager_id", "manager_last_name"))


def org_payroll(t: Tables) -> DataFrame:
    """Head count and payroll under each manager, over all levels."""
    staff = t.employees
    nodes = staff.select(F.col("employee_id").alias("id"), F.col("manager_id").alias("up"), F.coalesce("salary", F.lit(0)).cast("decimal(18,2)").alias("amount"))
    direct = staff.filter("manager_id <> employee_id").groupBy(F.col("manager_id").alias("id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    found = totals_below(nodes).filter("below > 0").join(direct, "id", "left")
    return found.join(staff.select(F.col("employee_id").alias("id"), "last_name"), "id").select(
        F.col("id").alias("employee_id"), "last_name", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        F.col("below").alias("all_reports"), F.col("levels").cast("int").alias("levels"), F.col("amount").cast("decimal(18,2)").alias("payroll"))


def departments_without_employees(t: Tables) -> DataFrame:
    staffed = t.employees.select("department_id").filter(F.col("department_id").isNotNull())
    return (t.departments.join(staffed, "department_id", "left_anti")
             .select("department_id", "department_name"))


def _extreme_averages(rows: DataFrame, key: str, highest: bool) -> DataFrame:
    """The groups with the highest or lowest average salary, ties kept.

    Whole cents are compared first, then what remains over them to 18 digits,
    which tells apart any two averages over up to a billion salaries each.
    """
    g = rows.groupBy(key).agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"))
    cents = (F.col("_sum") * 100).cast("decimal(38,0)")
    g = g.withColumn("_cents", F.floor(cents / F.col("_n")).cast("decimal(38,0)"))
    g = g.withColumn("_rest", (cents - F.col("_cents") * F.col("_n")).cast(EXACT) / F.col("_n").cast(EXACT))
    kept = ties_at_extreme(ties_at_extreme(g, "_cents", highest), "_rest", highest)
    return kept.withColumn("avg_salary", F.col("_sum").cast("double") / F.col("_n"))


def job_salary_extremes(t: Tables) -> DataFrame:
    """The jobs with the lowest average salary and the departments with the highest."""
    paid = t.employees.filter(F.col("salary").isNotNull())
    lowest = _extreme_averages(paid, "job_id", highest=False).join(t.jobs.select("job_id", "job_title"), "job_id", "left")
    in_department = paid.filter(F.col("department_id").isNotNull())
    highest = _extreme_averages(in_department, "department_id", highest=True).join(
        t.departments.select("department_id", "department_name"), "department_id", "left")
    return lowest.select(F.lit("lowest_job").alias("kind"), F.col("job_id").alias("group_id"),
                         F.col("job_title").alias("group_name"), "avg_salary").unionByName(
        highest.select(F.lit("highest_department").alias("kind"), F.col("department_id").cast("string").alias("group_id"),
                       F.col("department_name").alias("group_name"), "avg_salary"))


def above_department_average(t: Tables) -> DataFrame:
    e = t.employees.filter(F.col("department_id").isNotNull())
    dept = e.groupBy("department_id").agg(F.sum("salary").alias("_sum"),
                                          F.count("salary").alias("_n"))
    # Compare salary * n with the exact sum, so no rounded average decides a tie.
    return (e.join(dept, "department_id", "inner")
             .filter(F.col("salary") * F.col("_n") > F.col("_sum"))
             .select("employee_id", "last_name", "department_id", "salary",
                     (F.col("_sum") / F.col("_n")).cast("double").alias("dept_avg_salary")))


def department_salary_stats(t: Tables, min_salary_floor: float = 5000) -> DataFrame:
    g = t.employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.avg("salary").cast("double").alias("avg_salary"))
    g = g.filter(F.col("min_salary") > F.lit(min_salary_floor))
    names = t.departments.select("department_id", "department_name")
    return g.join(names, "department_id", "left").select(
        "department_id", "department_name", "employees", "min_salary", "max_salary", "avg_salary")


def same_department_as_u(t: Tables, letter: str = "u") -> DataFrame:
    e = t.employees
    depts = (e.filter(F.lower(F.col("last_name")).contains(letter.lower())
                      & F.col("department_id").isNotNull())
              .select("department_id"))
    return e.join(depts, "department_id", "left_semi").select("employee_id", "last_name",
                                                              "department_id")


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (df.filter(F.col(column).isNotNull()).groupBy(column).count()
              .filter(F.col("count") > 1)
              .select(F.lit(f"{table}.{column} unique").alias("check_name"),
                      F.col(column).cast("string").alias("value"),
                      F.col("count").alias("rows")))


def _dangling(child: DataFrame, child_name: str, column: str, parent: DataFrame,
              parent_name: str, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return (child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
                 .groupBy(column).count()
                 .select(F.lit(f"{child_name}.{column} -> {parent_name}.{parent_column}")
                         .alias("check_name"),
                         F.col(column).cast("string").alias("value"),
                         F.col("count").alias("rows")))


def hr_integrity_check(t: Tables) -> DataFrame:
    """One row per violated key constraint value; empty when the schema is clean."""
    e, d, j = t.employees, t.departments, t.jobs
    checks = [
        _duplicates(e, "employees", "employee_id"),
        _duplicates(e, "employees", "email"),
        _duplicates(d, "departments", "department_id"),
        _duplicates(j, "jobs", "job_id"),
        _dangling(e, "employees", "job_id", j, "jobs", "job_id"),
        _dangling(e, "employees", "department_id", d, "departments", "department_id"),
        _dangling(e, "employees", "manager_id", e, "employees", "employee_id"),
        _dangling(d, "departments", "manager_id", e, "employees", "employee_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


class IntegrityError(RuntimeError):
    """Raised when a key constraint of the HR schema is violated."""


def assert_hr_integrity(t: Tables, sample: int = 20) -> None:
    """Fail the run when any HR key constraint is violated."""
    found = hr_integrity_check(t).limit(sample).collect()
    if found:
        shown = "; ".join(f"{r.check_name} = {r.value} ({r.rows} rows)" for r in found)
        raise IntegrityError(f"HR key violations: {shown}")


def employee_tenure(t: Tables, as_of: dt.date = dt.date(2025, 1, 1),
                    from_year: int = 1997) -> DataFrame:
    e = t.employees.filter(F.col("hire_date") >= F.make_date(F.lit(from_year), F.lit(1), F.lit(1)))
    days = F.datediff(F.lit(as_of), F.col("hire_date"))
    return e.select("employee_id", "hire_date", days.cast("int").alias("days"),
                    (days / F.lit(365.0)).alias("years"),
                    (days / F.lit(365.0)).cast("bigint").alias("whole_years"))


@F.pandas_udf(T.StringType())
def plain_letters(text: pd.Series) -> pd.Series:
    """Lower case without accents; an accented letter becomes one plain letter."""
    decomposed = text.str.lower().str.normalize("NFD")
    return decomposed.str.replace("[\u0300-\u036f]", "", regex=True).str.normalize("NFC")


def employee_search(t: Tables, patterns: Sequence[tuple[str, str]] = (("first_name", "%e"), ("last_name", "__a%"))) -> DataFrame:
    """Employees of whom a column fits one of the patterns, longest e-mail address first.

    In a pattern ``%`` is any text and ``_`` one character.  Case and accents don't matter.
    """
    found = F.lit(False)
    for column, pattern in patterns:
        plain = "".join(c for c in unicodedata.normalize("NFD", pattern.lower()) if not "\u0300" <= c <= "\u036f")
        plain = unicodedata.normalize("NFC", plain).replace("\\", "\\\\")
        found = found | F.coalesce(plain_letters(column).like(plain), F.lit(False))
    return (t.employees.filter(found).select("employee_id", "first_name", "last_name", "department_id", "email").distinct()
            .orderBy(F.octet_length("email").desc(), F.col("department_id").asc_nulls_first(), "employee_id"))
