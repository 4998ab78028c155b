"""One entry point per job: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the raw housing tables as ``<name>.parquet``.
Each job reads what it needs from there and runs with its documented
defaults (clock 2024-03-15 12:00:00). Jobs that write tables return what they
wrote or a summary of it. They write to the lasting store that the session
setting ``spark.dormetric.store`` names and build on what is there; without
the setting, every run gets a store of its own under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dormetric.plans import (
    cascade,
    cycles,
    graphs,
    loading,
    lookups,
    matching,
    models,
    occupancy,
    publishing,
    quality,
    rebuilding,
    receivables,
    reports,
    sketches,
    workflows,
)
from dormetric.session import STORE_SETTING, new_work_dir
from dormetric.sources import store as store_tables
from dormetric.sources.schemas import FULL_LOAD_ORDER
from dormetric.sources.store import TableStore
from dormetric.sources.tables import Tables
from dormetric.streaming import intake


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    """The lasting store that the session names, else a fresh one for this run."""
    name = spark.conf.get(STORE_SETTING, None)
    return TableStore.named(spark, name) if name else TableStore(spark, new_work_dir(spark, purpose))


# ---------------------------------------------------------------- reports


def top_student_debtors(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_student_debtors(_t(spark, root))


def student_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_ranking(_t(spark, root))


def student_ranking_counted_once(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_ranking_counted_once(_t(spark, root))


def scholarship_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.scholarship_candidates(_t(spark, root))


def first_year_scholarship_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.scholarship_candidates(_t(spark, root), first_year_only=True)


def faculty_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.faculty_revenue(_t(spark, root))


def faculty_revenue_counted_once(spark: SparkSession, root: str) -> DataFrame:
    return reports.faculty_revenue(_t(spark, root), count_once=True)


def free_rooms(spark: SparkSession, root: str) -> DataFrame:
    return reports.free_rooms(_t(spark, root))


def dorm_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.dorm_revenue(_t(spark, root))


def displacement_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.displacement_ranking(_t(spark, root))


def displacement_ranking_current_only(spark: SparkSession, root: str) -> DataFrame:
    return reports.displacement_ranking(_t(spark, root), current_only=True)


def dorm_unpaid(spark: SparkSession, root: str) -> DataFrame:
    return reports.dorm_unpaid(_t(spark, root))


def eviction_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.eviction_candidates(_t(spark, root))


def resident_arrears(spark: SparkSession, root: str) -> DataFrame:
    return reports.resident_arrears(_t(spark, root))


# ---------------------------------------------------------------- data quality


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_t(spark, root))


def check_phone_format(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_phone_format(_t(spark, root))


def check_name_initial(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_name_initial(_t(spark, root))


def check_room_number(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_room_number(_t(spark, root))


def check_numeric_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_numeric_range(_t(spark, root))


def check_year_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_year_range(_t(spark, root))


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_allowed_values(_t(spark, root))


def check_width(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_width(_t(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_keys(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, root))


def check_alt_phone(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_alt_phone(_t(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(_t(spark, root))


# ---------------------------------------------------------------- lookups


def student_points(spark: SparkSession, root: str) -> DataFrame:
    return lookups.student_points(_t(spark, root))


def resident_contacts(spark: SparkSession, root: str) -> DataFrame:
    return lookups.resident_contacts(_t(spark, root))


def room_availability(spark: SparkSession, root: str) -> DataFrame:
    return lookups.room_availability(_t(spark, root))


def roommates(spark: SparkSession, root: str) -> DataFrame:
    return lookups.roommates(_t(spark, root))


def residence_months(spark: SparkSession, root: str) -> DataFrame:
    return lookups.residence_months(_t(spark, root))


def invoice_totals_by_phone(spark: SparkSession, root: str) -> DataFrame:
    return lookups.invoice_totals_by_phone(_t(spark, root))


# ---------------------------------------------------------------- receivables


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    return receivables.receivables_aging(_t(spark, root))


def monthly_invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    return receivables.monthly_invoice_summary(_t(spark, root))


def arrears_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return receivables.arrears_trend_monthly(_t(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return receivables.payment_reconciliation(_t(spark, root))


def top_debtors_per_dorm(spark: SparkSession, root: str) -> DataFrame:
    return receivables.top_debtors_per_dorm(_t(spark, root))


# ---------------------------------------------------------------- occupancy


def occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.occupancy_by_month(_t(spark, root))


def overbooked_rooms(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.overbooked_rooms(_t(spark, root))


def overlapping_stays_by_resident(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.overlapping_stays_by_resident(_t(spark, root))


def nationality_mix_by_dorm(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.nationality_mix_by_dorm(_t(spark, root))


def faculty_presence_by_dorm(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.faculty_presence_by_dorm(_t(spark, root))


# ---------------------------------------------------------------- workflows


def dedupe_intake(spark: SparkSession, root: str) -> DataFrame:
    return workflows.dedupe_intake(_t(spark, root), _store(spark, "dedupe_intake"))


def intake_latency_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return workflows.intake_latency_by_kind(_t(spark, root))


def issue_monthly_invoices(spark: SparkSession, root: str) -> DataFrame:
    return workflows.issue_monthly_invoices(_t(spark, root), _store(spark, "invoicing"))


def apply_payments(spark: SparkSession, root: str) -> DataFrame:
    return workflows.apply_payments(_t(spark, root), _store(spark, "payments"))


def verify_applications(spark: SparkSession, root: str) -> DataFrame:
    return workflows.verify_applications(_t(spark, root))


def allocate_rooms(spark: SparkSession, root: str) -> DataFrame:
    return workflows.allocate_rooms(_t(spark, root), _store(spark, "allocation"))


def exchange_rooms(spark: SparkSession, root: str) -> DataFrame:
    return workflows.exchange_rooms(_t(spark, root), _store(spark, "exchange"))


def check_in_out(spark: SparkSession, root: str) -> DataFrame:
    return workflows.check_in_out(_t(spark, root), _store(spark, "moves"))


def assign_stay_ids(spark: SparkSession, root: str) -> DataFrame:
    return workflows.assign_stay_ids(_t(spark, root), _store(spark, "stay_ids"))


# ---------------------------------------------------------------- cycles


def accommodation_cycle(spark: SparkSession, root: str) -> DataFrame:
    return cycles.accommodation_cycle(_t(spark, root), _store(spark, "season"))


def billing_cycle(spark: SparkSession, root: str) -> DataFrame:
    return cycles.billing_cycle(_t(spark, root), _store(spark, "billing"))


# ---------------------------------------------------------------- the store itself


def rebuild_store(spark: SparkSession, root: str) -> DataFrame:
    return rebuilding.rebuild_store(_t(spark, root), _store(spark, "rebuild"))


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the housing tables the store lacks, typed and empty, and list all."""
    store = _store(spark, "create")
    store_tables.create_tables(store, FULL_LOAD_ORDER)
    return rebuilding.stored_tables(store)


def append_tables(spark: SparkSession, root: str) -> DataFrame:
    """Append the folder's rows to the store's tables and list them."""
    return rebuilding.append_tables(_t(spark, root), _store(spark, "append"))


def drop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Drop the store's housing tables and return their names, children first."""
    dropped = store_tables.drop_tables(_store(spark, "drop"), FULL_LOAD_ORDER)
    return spark.createDataFrame([(name,) for name in dropped], "table_name string")


# ---------------------------------------------------------------- cascade


def cascade_delete_residents(spark: SparkSession, root: str) -> DataFrame:
    return cascade.cascade_delete_residents(_t(spark, root), _store(spark, "delete_residents"))


def cascade_delete_dormitories(spark: SparkSession, root: str) -> DataFrame:
    return cascade.cascade_delete_dormitories(_t(spark, root), _store(spark, "delete_dormitories"))


def restrict_delete_dormitories(spark: SparkSession, root: str) -> DataFrame:
    return cascade.restrict_delete_dormitories(_t(spark, root))


def cascade_update_phone(spark: SparkSession, root: str) -> DataFrame:
    return cascade.cascade_update_phone(_t(spark, root), _store(spark, "phone_change"))


# ---------------------------------------------------------------- loading


def load_validated_tables(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_validated_tables(_t(spark, root), _store(spark, "load"))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    return loading.quarantine_invalid_rows(_t(spark, root), _store(spark, "quarantine"))


# ---------------------------------------------------------------- publishing


def report_book(spark: SparkSession, root: str) -> DataFrame:
    return publishing.report_book(_t(spark, root), _store(spark, "reports"))


def publish_arrears_view(spark: SparkSession, root: str) -> DataFrame:
    return publishing.publish_arrears_view(_t(spark, root), _store(spark, "views"))


# ---------------------------------------------------------------- streaming


def payments_stream_settlement(spark: SparkSession, root: str) -> DataFrame:
    return intake.payments_stream_settlement(spark, root, _store(spark, "settlement"))


def daily_payments_stream(spark: SparkSession, root: str) -> DataFrame:
    return intake.daily_payments_stream(spark, root, _store(spark, "daily_payments"))


def move_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return intake.move_counts_stream(spark, root, _store(spark, "move_counts"))


# ---------------------------------------------------------------- graphs


def household_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graphs.household_clusters(_t(spark, root))


def roommate_contact_groups(spark: SparkSession, root: str) -> DataFrame:
    return graphs.roommate_contact_groups(_t(spark, root))


# ---------------------------------------------------------------- matching


def stable_room_matching(spark: SparkSession, root: str) -> DataFrame:
    return matching.stable_room_matching(_t(spark, root))


def rehouse_displaced_students(spark: SparkSession, root: str) -> DataFrame:
    return matching.rehouse_displaced_students(_t(spark, root))


# ---------------------------------------------------------------- sketches


def approx_distinct_payers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_payers_by_month(_t(spark, root))


def approx_debt_quantiles_by_dorm(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_debt_quantiles_by_dorm(_t(spark, root))


def approx_top_payers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_payers(_t(spark, root))


def approx_ranking_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_ranking_percentiles(_t(spark, root))


# ---------------------------------------------------------------- models


def payment_default_model(spark: SparkSession, root: str) -> DataFrame:
    return models.payment_default_model(_t(spark, root))


def application_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.application_demand_forecast(_t(spark, root))


def rent_billing_gaps(spark: SparkSession, root: str) -> DataFrame:
    return models.rent_billing_gaps(_t(spark, root))


# ---------------------------------------------------------------- receivables


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    return receivables.account_statements(_t(spark, root))


def invoice_reissues(spark: SparkSession, root: str) -> DataFrame:
    return receivables.invoice_reissues(_t(spark, root))


# ---------------------------------------------------------------- receivables


def resident_balance(spark: SparkSession, root: str) -> DataFrame:
    return receivables.resident_balance(_t(spark, root))


# ---------------------------------------------------------------- lookups


def room_type_vacancy(spark: SparkSession, root: str) -> DataFrame:
    return lookups.room_type_vacancy(_t(spark, root))


# ---------------------------------------------------------------- faculties and vacancies


def dorm_faculties_report(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.dorm_faculties_report(_t(spark, root))


def check_faculty_catalog(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_faculty_catalog(_t(spark, root))


def vacancy_losses(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.vacancy_losses(_t(spark, root))
