"""Streaming commands. Each resumes where it left off when restarted with the same target."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.cli import options
from shelfrank.cli.options import Commands, Options, Run, option, switch
from shelfrank.functions.times import SECONDS_PER_HOUR
from shelfrank.operators import heavy_hitters
from shelfrank.operators.serving import latest_documents
from shelfrank.operators.similar_lists import rank_lists
from shelfrank.plans.stores import PREFILLED_RECS
from shelfrank.settings import BATCH_INTERVAL
from shelfrank.sources.documents import DocumentStore
from shelfrank.sources.streams import parse_channel
from shelfrank.streaming import (
    bursts,
    ingest,
    live,
    logs,
    model_tracking,
    popularity,
    shop,
)
from shelfrank.streaming.online import OnlineJob, StatefulOnlineJob
from shelfrank.streaming.retraining import Retraining
from shelfrank.streaming.runner import TriggerSettings, await_all
from shelfrank.streaming.similarity import PublishedSimilarity
from shelfrank.tables import SIMILAR_LISTS, STORED_RECS

commands = Commands()

Queries = list[StreamingQuery]

_CHANNEL_HELP = "kafka://host:port/topic or a folder"
_STORE_HELP = "mongodb://host/database, or a folder"
_LOGS_OPTION = option(
    "--logs", f"the log stream: {_CHANNEL_HELP}", type=parse_channel, required=True
)
_MESSAGES_OPTION = option(
    "--messages",
    f"the rating stream: {_CHANNEL_HELP}",
    type=parse_channel,
    required=True,
)
_FORWARD_OPTION = option(
    "--messages",
    f"where to forward to, if not a folder of the target: {_CHANNEL_HELP}",
    type=parse_channel,
)
_TRIGGER_OPTIONS = option(
    "--interval", "time between batches", default=BATCH_INTERVAL
) | switch("--drain", "work off what is there, then end")


def stream_command(*option_groups: Options) -> Callable:
    """Register a command that starts streaming queries and awaits their termination."""

    def register(start_queries: Callable[[Run, TriggerSettings], Queries]) -> Callable:
        @wraps(start_queries)
        def action(run: Run) -> None:
            await_all(
                start_queries(run, TriggerSettings(run.args.interval, run.args.drain))
            )

        return commands.add(*option_groups, _TRIGGER_OPTIONS)(action)

    return register


@stream_command(_LOGS_OPTION, _FORWARD_OPTION, options.WRITES)
def filter_logs(run: Run, pace: TriggerSettings) -> Queries:
    """Forward rating payloads from the log stream to the rating stream."""
    messages = run.args.messages or logs.forwarded_folder(run.target)
    return logs.start_log_filter(run.args.logs, messages, run.target, pace)


@stream_command(
    _MESSAGES_OPTION,
    options.READS_AND_WRITES,
    options.SCORING,
    switch("--stateful", "keep recent and rated products current from the stream"),
    switch(
        "--published", "use the versions of publish-similarity, not the source's store"
    ),
    switch(
        "--live-recents", "read what track-recents keeps in the source, not the dump"
    ),
    option(
        "--store",
        f"also replace the changed lists in: {_STORE_HELP}",
        type=DocumentStore,
    ),
    option(
        "--start-from",
        "begin a new store with the source's stored lists, or with what prefill left in the target",
        choices=("stored", "prefilled"),
    ),
)
def online(run: Run, pace: TriggerSettings) -> Queries:
    """Replace a user's stored recommendations whenever they submit a rating."""
    job_class = StatefulOnlineJob if run.args.stateful else OnlineJob
    similarity = PublishedSimilarity(run.target) if run.args.published else None
    if run.args.stateful and run.args.live_recents:
        raise SystemExit("shelfrank online: --stateful keeps recent ratings itself")
    job = job_class(
        run.source,
        run.target,
        similarity,
        run.online_rules,
        run.args.store,
        run.args.live_recents,
    )
    return job.start(run.args.messages, pace, _read_initial_recs(run))


@stream_command(
    _LOGS_OPTION, _FORWARD_OPTION, options.READS_AND_WRITES, options.SCORING
)
def live_path(run: Run, pace: TriggerSettings) -> Queries:
    """Run filter-logs and online together to produce recommendations from raw log lines."""
    return live.start_live_path(
        run.args.logs, run.source, run.target, pace, run.args.messages, run.online_rules
    )


@stream_command(
    _LOGS_OPTION,
    option(
        "--store",
        f"the shop's collections: {_STORE_HELP}",
        type=DocumentStore,
        required=True,
    ),
    options.READS_AND_WRITES,
    options.SCORING,
)
def live_shop(run: Run, pace: TriggerSettings) -> Queries:
    """Update the shop's ratings, recent ratings and recommendations for each logged rating."""
    return shop.start_live_shop(
        run.args.logs, run.args.store, run.source, run.target, pace, run.online_rules
    )


@stream_command(
    _LOGS_OPTION,
    _FORWARD_OPTION,
    options.READS_AND_WRITES,
    options.SCORING,
    options.LISTS,
    options.grid_options(Retraining.grid),
    option(
        "--every-hours",
        "hours between two trainings",
        default=Retraining.period // SECONDS_PER_HOUR,
    ),
    switch(
        "--centre-vectors", "subtract the mean product vector before taking cosines"
    ),
)
def learning_loop(run: Run, pace: TriggerSettings) -> Queries:
    """Run live-path and periodically retune, retrain and swap the similarity table."""
    period = run.args.every_hours * SECONDS_PER_HOUR
    retraining = Retraining(period, run.grid, run.list_rules, run.args.centre_vectors)
    return live.start_learning_loop(
        run.args.logs,
        run.source,
        run.target,
        pace,
        run.args.messages,
        run.online_rules,
        retraining,
    )


@commands.add(
    options.READS_AND_WRITES,
    option(
        "--valid-from",
        "ISO time of arrival from which it holds, in UTC unless it has an offset; else at once",
        type=datetime.fromisoformat,
    ),
)
def publish_similarity(run: Run) -> None:
    """Publish the source's similarity table as the next version for a running online job."""
    valid_from = run.args.valid_from
    if valid_from is not None:
        valid_from = int(
            valid_from.replace(tzinfo=valid_from.tzinfo or UTC).timestamp()
        )
    published = PublishedSimilarity(run.target)
    version = max(published.versions(), default=0) + 1
    published.publish(version, rank_lists(run.source.read(SIMILAR_LISTS)), valid_from)


@stream_command(_MESSAGES_OPTION, options.WRITES)
def parse_messages(run: Run, pace: TriggerSettings) -> Queries:
    """Append well-formed messages to the event table and quarantine malformed ones."""
    return ingest.start_event_log(run.args.messages, run.target, pace)


@stream_command(_MESSAGES_OPTION, options.READS_AND_WRITES)
def ingest_ratings(run: Run, pace: TriggerSettings) -> Queries:
    """Append each streamed rating to the live ratings table exactly once."""
    return ingest.start_ingest(run.args.messages, run.source, run.target, pace)


@stream_command(_MESSAGES_OPTION, options.READS_AND_WRITES, options.RECENTS)
def track_recents(run: Run, pace: TriggerSettings) -> Queries:
    """Keep every user's latest ratings up to date."""
    messages = run.args.messages
    max_recents = run.args.recents
    return ingest.start_recent_lists(
        messages, run.source, run.target, pace, max_recents
    )


@stream_command(_MESSAGES_OPTION, options.READS_AND_WRITES)
def track_statistics(run: Run, pace: TriggerSettings) -> Queries:
    """Add streamed ratings to the running totals per product and month."""
    return popularity.start_running_totals(
        run.args.messages, run.source, run.target, pace
    )


@stream_command(_MESSAGES_OPTION, options.WRITES, options.LENGTH)
def track_trending(run: Run, pace: TriggerSettings) -> Queries:
    """Track the most rated products over 24-hour windows that slide every six hours."""
    return popularity.start_trending(
        run.args.messages, run.target, pace, run.args.length
    )


@stream_command(
    _MESSAGES_OPTION,
    options.WRITES,
    option(
        "--counters", "products kept in the summary", default=heavy_hitters.NUM_COUNTERS
    ),
)
def track_heavy_products(run: Run, pace: TriggerSettings) -> Queries:
    """Track the most rated products across the whole stream in fixed memory."""
    return popularity.start_heavy_hitters(
        run.args.messages, run.target, pace, run.args.counters
    )


@stream_command(
    _MESSAGES_OPTION,
    options.WRITES,
    option(
        "--gap",
        "most seconds between two ratings of a burst",
        default=bursts.BurstSettings.gap,
    ),
    option("--size", "fewest ratings of a burst", default=bursts.BurstSettings.size),
)
def track_bursts(run: Run, pace: TriggerSettings) -> Queries:
    """Flag accounts with bot-like rating bursts and quarantine their ratings."""
    settings = bursts.BurstSettings(run.args.gap, run.args.size)
    return bursts.start_burst_detection(run.args.messages, run.target, pace, settings)


@stream_command(_LOGS_OPTION, options.WRITES)
def track_log_health(run: Run, pace: TriggerSettings) -> Queries:
    """Track the hourly count of log lines that contain a valid rating."""
    return logs.start_log_health(run.args.logs, run.target, pace)


@stream_command(_MESSAGES_OPTION, options.READS_AND_WRITES)
def track_model_error(run: Run, pace: TriggerSettings) -> Queries:
    """Track the stored model's daily error and coverage on live ratings."""
    return model_tracking.start_error_tracking(
        run.args.messages, run.source, run.target, pace
    )


@stream_command(_MESSAGES_OPTION, options.READS_AND_WRITES, options.REGULARISATION)
def fold_in_users(run: Run, pace: TriggerSettings) -> Queries:
    """Refit a user's factor vector whenever they submit a rating."""
    return model_tracking.start_user_fold_in(
        run.args.messages, run.source, run.target, pace, run.args.regularisation
    )


def _read_initial_recs(run: Run) -> DataFrame | None:
    if run.args.start_from == "stored":
        return latest_documents(run.source.read(STORED_RECS))
    return (
        run.target.read(PREFILLED_RECS) if run.args.start_from == "prefilled" else None
    )
