"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from tutormart.analytics.costs import (
    cost_at_current_prices,
    cost_by_model_version,
    cost_by_provider_month,
    cost_spikes,
    message_prices,
    unpriced_messages,
)
from tutormart.analytics.engagement import (
    conversation_summary,
    rolling_active_users,
    study_sessions,
    weekly_retention,
)
from tutormart.analytics.feedback import (
    app_ratings_by_plan,
    feedback_summary,
    model_error_rates,
)
from tutormart.analytics.sketches import (
    approx_active_users,
    approx_heavy_conversations,
    approx_token_percentiles,
)
from tutormart.analytics.subscriptions import (
    active_subscribers_by_day,
    free_tier_overruns,
    plan_transitions,
    usage_by_plan_at_send_time,
)
from tutormart.analytics.usage import (
    modality_mix,
    usage_by_calendar_day,
    usage_by_day,
    usage_by_period,
)
from tutormart.analytics.users import (
    top_users_by_cost,
    usage_by_plan,
    user_usage_summary,
)
from tutormart.landing.entities import land_entities_full_refresh
from tutormart.landing.events import land_message_reviews, land_messages
from tutormart.landing.reports import landing_schema_drift, landing_sync_report
from tutormart.learning.feedback import negative_feedback_model
from tutormart.learning.forecast import daily_token_forecast
from tutormart.learning.segments import user_segments
from tutormart.marts.model_history import (
    models_history_from_changelog,
    models_snapshot_changes,
)
from tutormart.plans.build import daily_build, gated_build
from tutormart.plans.cycle import land_and_build
from tutormart.plans.export import bi_message_extract
from tutormart.plans.fact_audit import fct_incremental_drift, fct_lookback_batch
from tutormart.plans.fact_load import (
    fct_backfill_runs,
    fct_messages_incremental,
    fct_schema_sync,
)
from tutormart.plans.fact_repair import (
    fct_late_message_merge,
    fct_late_owner_merge,
    fct_late_review_merge,
    fct_orphans_to_unknown,
    fct_restate_prices,
)
from tutormart.plans.publish import (
    dim_date,
    dim_models,
    dim_users,
    fct_messages,
    models_snapshot,
    publish_marts,
    user_plan_history,
)
from tutormart.quality.failure_tables import dq_failure_tables
from tutormart.quality.freshness import source_freshness
from tutormart.quality.keys import (
    dq_duplicate_keys,
    dq_orphan_keys,
    dq_unaccepted_values,
)
from tutormart.quality.load_gate import daily_load_gate
from tutormart.quality.profiles import (
    dq_null_profile,
    dq_unknown_members,
    late_arrival_profile,
    source_volumes,
)
from tutormart.quality.report import (
    dq_business_rules,
    dq_failing_rows,
    dq_mart_checks,
    dq_source_checks,
    dq_staging_checks,
    quality_report,
)
from tutormart.quality.rules import (
    dq_messages_before_conversation,
    dq_time_fallbacks,
    dq_token_bounds,
)
from tutormart.quality.timelines import (
    dq_model_catalog,
    dq_subscription_intervals,
    models_history_audit,
)
from tutormart.staging.messages import (
    rejected_messages,
    stg_conversations,
    stg_messages,
)
from tutormart.staging.models import stg_models
from tutormart.staging.reconciliation import staging_reconciliation
from tutormart.staging.reviews import stg_app_reviews, stg_message_reviews
from tutormart.staging.users import stg_plans, stg_users, users_without_pii
from tutormart.streaming.feed_to_marts import stream_feed_to_marts
from tutormart.streaming.intake import (
    stream_land_message_reviews,
    stream_land_messages,
    stream_stage_messages,
)
from tutormart.streaming.marts import (
    stream_dim_users,
    stream_fct_messages,
    stream_models_snapshot,
)
from tutormart.streaming.monitors import (
    stream_hourly_cost,
    stream_quality_monitor,
    stream_review_matches,
)

JOBS = {
    job.__name__: job
    for job in (
        daily_build,
        gated_build,
        land_and_build,
        publish_marts,
        bi_message_extract,
        fct_lookback_batch,
        fct_incremental_drift,
        fct_messages_incremental,
        fct_backfill_runs,
        fct_schema_sync,
        fct_late_review_merge,
        fct_late_message_merge,
        fct_late_owner_merge,
        fct_restate_prices,
        fct_orphans_to_unknown,
        models_snapshot,
        dim_models,
        dim_date,
        dim_users,
        user_plan_history,
        fct_messages,
        land_entities_full_refresh,
        land_messages,
        land_message_reviews,
        landing_sync_report,
        landing_schema_drift,
        stg_messages,
        stg_conversations,
        rejected_messages,
        stg_models,
        staging_reconciliation,
        stg_message_reviews,
        stg_app_reviews,
        stg_users,
        stg_plans,
        users_without_pii,
        models_snapshot_changes,
        models_history_from_changelog,
        source_freshness,
        dq_duplicate_keys,
        dq_orphan_keys,
        dq_unaccepted_values,
        daily_load_gate,
        source_volumes,
        dq_unknown_members,
        dq_null_profile,
        late_arrival_profile,
        quality_report,
        dq_failing_rows,
        dq_failure_tables,
        dq_source_checks,
        dq_staging_checks,
        dq_mart_checks,
        dq_business_rules,
        dq_messages_before_conversation,
        dq_token_bounds,
        dq_time_fallbacks,
        dq_model_catalog,
        models_history_audit,
        dq_subscription_intervals,
        message_prices,
        cost_by_model_version,
        cost_by_provider_month,
        cost_at_current_prices,
        cost_spikes,
        unpriced_messages,
        conversation_summary,
        study_sessions,
        rolling_active_users,
        weekly_retention,
        feedback_summary,
        model_error_rates,
        app_ratings_by_plan,
        approx_active_users,
        approx_token_percentiles,
        approx_heavy_conversations,
        active_subscribers_by_day,
        plan_transitions,
        usage_by_plan_at_send_time,
        free_tier_overruns,
        usage_by_day,
        usage_by_period,
        usage_by_calendar_day,
        modality_mix,
        usage_by_plan,
        top_users_by_cost,
        user_usage_summary,
        negative_feedback_model,
        daily_token_forecast,
        user_segments,
        stream_land_messages,
        stream_land_message_reviews,
        stream_stage_messages,
        stream_fct_messages,
        stream_feed_to_marts,
        stream_models_snapshot,
        stream_dim_users,
        stream_hourly_cost,
        stream_review_matches,
        stream_quality_monitor,
    )
}
