"""Registry of jobs that can be run by name.

A job takes a session and an input table directory, and returns a DataFrame. Jobs that write tables
also take ``store_dir``; without it they do a dry run whose tables last until the application exits.
"""

from playledger.models import (
    affinity,
    concerts,
    forecast,
    hype,
    recommendations,
    returning,
    segments,
)
from playledger.plans import (
    backfill,
    bootstrap,
    daily_totals,
    erasure,
    ingest,
    landing,
    layouts,
    load,
    maintenance,
    preview,
    recovery,
    refresh,
)
from playledger.quality import constraints, feeds, gate, lateness, plausibility, staging
from playledger.reports import (
    activity,
    breakdowns,
    charts,
    credits,
    estimates,
    listed_artists,
    payloads,
    rankings,
    recap,
    regions,
    sessions,
    taste,
    top_lists,
)
from playledger.streaming import ingest as stream_ingest
from playledger.streaming import load as stream_load
from playledger.streaming import sessions as stream_sessions
from playledger.streaming import totals as stream_totals

BATCH_JOBS = (
    bootstrap.bootstrap_tables,
    ingest.ingest_recently_played,
    ingest.ingest_top_tracks,
    ingest.ingest_top_artists,
    landing.scan_play_page_files,
    landing.scan_top_track_folders,
    layouts.partition_facts_by_day,
    layouts.dashboard_extract,
    layouts.artist_catalog,
    load.load_warehouse,
    load.rebuild_warehouse,
    load.merge_dim_album,
    load.merge_dim_track,
    load.merge_dim_artist,
    load.merge_track_artists,
    load.append_fact_plays,
    recovery.daily_refresh_restart,
    refresh.daily_refresh,
    preview.preview_dimension_changes,
    backfill.backfill_catalog,
    maintenance.expire_staged_plays,
    maintenance.compact_tables,
    daily_totals.refresh_daily_totals,
    erasure.erase_closed_accounts,
)

CHECKS = (
    constraints.primary_key_audit,
    constraints.not_null_audit,
    constraints.foreign_key_audit,
    feeds.feed_health,
    feeds.follow_page_chains,
    feeds.play_batch_metrics,
    feeds.rejected_play_items,
    gate.validate_warehouse,
    lateness.late_play_arrivals,
    lateness.approx_ingest_delay,
    plausibility.play_history_gaps,
    plausibility.daily_volume_check,
    plausibility.implausible_listening,
    plausibility.duplicate_releases,
    staging.load_violations,
    staging.payload_member_profile,
    staging.reconcile_staging_with_facts,
    staging.stale_artist_links,
    staging.repeated_top_snapshots,
)

REPORTS = (
    activity.plays_per_day,
    activity.listener_plays_per_day,
    activity.plays_by_weekday_hour,
    activity.daily_plays_trend,
    activity.listening_streaks,
    activity.artist_discovery,
    activity.listener_retention,
    breakdowns.plays_by_context,
    breakdowns.listening_rollup,
    charts.top_tracks,
    charts.top_tracks_in_period,
    charts.top_artists,
    charts.top_albums,
    charts.weekly_artist_chart,
    charts.trending_tracks,
    credits.artist_role_plays,
    credits.artist_collaborations,
    credits.collaboration_groups,
    credits.collaboration_distance,
    estimates.approx_artist_reach,
    estimates.approx_rolling_reach,
    estimates.approx_heavy_tracks,
    listed_artists.latest_top_artists,
    listed_artists.artist_profiles,
    listed_artists.monthly_genre_plays,
    payloads.flatten_staged_payloads,
    payloads.track_change_history,
    rankings.preference_base,
    rankings.personal_rank,
    rankings.personal_rank_by_name,
    rankings.artist_rank,
    rankings.listener_track_rank,
    rankings.listener_top_artists,
    rankings.time_range_rankings,
    recap.listener_year_recap,
    regions.artist_heatmap_by_state,
    regions.regional_trend_comparison,
    sessions.listening_sessions,
    sessions.track_skip_rates,
    sessions.next_track_transitions,
    sessions.albums_played_in_order,
    sessions.track_flow_rank,
    taste.similar_artists,
    taste.approx_similar_listeners,
    top_lists.latest_top_tracks,
    top_lists.top_track_rank_moves,
    top_lists.rising_top_tracks,
    top_lists.top_tracks_versus_plays,
)

MODELS = (
    affinity.artist_region_affinity,
    concerts.concert_chances,
    forecast.forecast_daily_plays,
    hype.hype_score,
    recommendations.recommend_artists,
    returning.predict_listener_return,
    segments.listener_segments,
)

STREAMS = (
    stream_ingest.stream_ingest_plays,
    stream_ingest.stream_ingest_top_tracks,
    stream_load.stream_load_warehouse,
    stream_load.stream_refresh,
    stream_sessions.stream_listening_sessions,
    stream_totals.stream_plays_per_day,
    stream_totals.stream_preference_base,
    stream_totals.stream_top_artists,
)

JOBS = {
    job.__name__: job for job in (*BATCH_JOBS, *CHECKS, *REPORTS, *MODELS, *STREAMS)
}
