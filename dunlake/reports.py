"""The reports that the command line offers. Each takes a session and the archive's folder, and gives a DataFrame."""

from dunlake.analytics import (
    aging,
    clients,
    estimates,
    history,
    ledger,
    payments,
    recovery,
    reminders,
    subscriptions,
    trends,
)
from dunlake.models import anomalies, collection, disputes, portfolio
from dunlake.quality import controls, records, text

# These read raw rows or their history.
HISTORY_REPORTS = (
    text.clean_text_values,
    text.repair_mojibake,
    text.column_quality_profile,
    records.silver_row_accounting,
    records.conflicting_keys,
    controls.snapshot_completeness,
    history.snapshot_change_feed,
    history.client_history,
    history.risk_migration,
    trends.kpi_backfill,
    aging.aging_open_and_vanished,
    aging.aging_roll_rates,
    aging.aging_exit_probability,
    recovery.agency_handovers,
    reminders.dunning_gaps,
    estimates.approx_heavy_clients,
)

# These need only current rows, so they also take a `Lake` and then read its stored silver.
CURRENT_REPORTS = (
    text.cast_typed_values,
    records.orphan_references,
    records.unrecognised_labels,
    controls.client_mart_coverage,
    controls.stale_aging_labels,
    clients.client_overview,
    clients.segment_risk_subtotals,
    clients.top_debtors_per_segment,
    clients.debt_concentration,
    clients.client_identity_clusters,
    recovery.agency_recovery_allocated,
    recovery.vintage_recovery_curves,
    recovery.monthly_receivables_dso,
    payments.invoice_settlement,
    payments.payment_fifo_allocation,
    payments.duplicate_payments,
    payments.instalment_schedule,
    ledger.ledger_running_balance,
    ledger.ledger_reconciliation,
    reminders.payment_reminder_attribution,
    reminders.promise_kept_rate,
    subscriptions.suspension_episodes,
    subscriptions.contract_renewal_chains,
    estimates.approx_mart_client_counts,
    estimates.approx_rolling_active_clients,
    estimates.approx_arrears_quantiles,
    collection.reminder_success_model,
    collection.late_payment_model,
    portfolio.churn_model,
    portfolio.risk_score_imputation,
    portfolio.debtor_clusters,
    disputes.dispute_category_model,
    anomalies.ledger_anomaly_scores,
)

REPORTS = HISTORY_REPORTS + CURRENT_REPORTS
