"""Registry of all jobs, keyed by CLI name."""

from panewright.plans.custom import own_code, own_table
from panewright.plans.feeds import health, ingest, relays, routing
from panewright.plans.files import backfills, publishing, validation
from panewright.plans.game import (
    activity,
    matches,
    ratings,
    roster,
    scores,
    styles,
    weapons,
    win_model,
)
from panewright.plans.retail import (
    alerts,
    archive,
    baskets,
    emission,
    lateness,
    ledger,
    models,
    profit,
    reports,
    sale_time,
    serving,
    sketches,
    tills,
    triggered_profit,
    tuning,
)

JOBS = {
    job.__name__: job
    for job in (
        relays.relay,
        relays.suppress_resends,
        routing.route_shared_topic,
        ingest.clean_messages,
        ingest.parse_sales,
        ingest.parse_game,
        health.feed_health,
        backfills.text_scan,
        backfills.file_profit_backfill,
        backfills.file_battle_scores,
        validation.file_validation_gate,
        publishing.publish_files,
        profit.row_profit,
        profit.store_profit_tumbling,
        profit.store_profit_sliding,
        profit.product_and_store_profit,
        profit.store_profit_deduplicated,
        profit.profit_rollup,
        triggered_profit.profit_delay_trigger,
        triggered_profit.profit_early_late_trigger,
        triggered_profit.profit_composite_trigger,
        triggered_profit.wall_clock_profit,
        emission.emit_once_after_delay,
        emission.emit_early,
        emission.emit_on_count,
        emission.emit_count_or_delay,
        emission.emit_count_and_delay,
        emission.sliding_early_panes,
        emission.emit_late,
        emission.late_profit_corrections,
        sale_time.drop_late_rows,
        sale_time.event_time_sliding,
        sale_time.event_time_sessions,
        serving.store_profit_upsert,
        serving.product_session_merge,
        ledger.profit_subscriber_ledger,
        tuning.source_watermark,
        tuning.clock_reconciliation,
        tuning.session_gap_sweep,
        tuning.trigger_policy_comparison,
        lateness.lateness_tradeoff,
        lateness.arrival_delay_quantiles,
        lateness.adaptive_lateness,
        alerts.loss_streak_alerts,
        alerts.store_silence_alerts,
        alerts.profit_spike_alerts,
        tills.till_clock_audit,
        tills.store_backlog_flushes,
        archive.tumbling_window,
        archive.sliding_window,
        archive.session_window,
        reports.top_products_per_window,
        reports.location_category_profit,
        reports.store_profit_trend,
        reports.session_window_attribution,
        baskets.products_sold_together,
        sketches.distinct_products_approx,
        sketches.hot_products_approx,
        models.price_response,
        models.store_profit_forecast,
        scores.player_team_scores,
        scores.wall_clock_scores,
        scores.all_time_team_wins,
        scores.final_scores,
        scores.leaderboards,
        scores.player_share_of_team,
        scores.player_totals_upsert,
        roster.player_roster_history,
        weapons.weapon_session_score,
        weapons.session_early_panes,
        weapons.battle_points,
        weapons.best_weapon_per_player,
        weapons.weapon_matchups,
        activity.play_sessions,
        activity.concurrent_players,
        activity.win_burst_alerts,
        activity.win_streaks,
        activity.active_players_approx,
        activity.player_retention,
        matches.team_lead_changes,
        matches.game_summaries,
        matches.revenge_battles,
        matches.rival_groups,
        ratings.player_strength,
        ratings.team_ratings,
        win_model.battle_win_model,
        styles.player_styles,
        own_code.custom_map_filter,
        own_code.custom_combiner,
        own_code.triggered_aggregate,
        own_code.flat_map_fields,
        own_table.user_event_sessions,
    )
}
