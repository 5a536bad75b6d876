"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Failed jobs can safely be rerun.
"""

from __future__ import annotations

import argparse
import inspect
import textwrap
from collections.abc import Callable, Sequence
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from postyard.functions.object_keys import DEFAULT_FOLDER
from postyard.jobs import archive, exports, history, ingest, load, repartition, system
from postyard.plans.catalog import discover_plans
from postyard.schemas import REQUEST
from postyard.session import build_session
from postyard.sources import addresses, snapshot, stores
from postyard.sources.json_files import read_json_lines
from postyard.sources.logs import Log, PartitionedLog
from postyard.sources.tables import FileTable, InsertTarget, Store, UpsertTarget
from postyard.streaming.delivery import RequestDelivery
from postyard.streaming.followers import FollowerJumps
from postyard.streaming.load import InsertOnlyLoad, republish_stream, upsert_stream
from postyard.streaming.resends import PostBursts, RetryDeduplicator
from postyard.streaming.runner import Subscription
from postyard.streaming.traffic import ClosedHours, HourlyCategories, SenderQuality
from postyard.streaming.trending import TrendingTags

_MONITORS = {
    "closed-hours": ClosedHours,
    "follower-jumps": FollowerJumps,
    "hourly-categories": HourlyCategories,
    "post-bursts": PostBursts,
    "sender-quality": SenderQuality,
    "trending-tags": TrendingTags,
}
_RESULTS = {
    **_MONITORS,
    "delivery": RequestDelivery,
    "history": history.message_history,
    "post-tags": exports.post_tags,
    "versions": history.version_history,
}


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


_OPTIONS = {
    "--requests": _required_option("Parquet files of captured requests"),
    "--source": _required_option("address of the upstream table"),
    "--log": _required_option("address of the message log"),
    "--target-log": _required_option("address of the log to write"),
    "--archive": _required_option("address of the archive"),
    "--files": _required_option(
        "folder or glob of *.json files with one record per line"
    ),
    "--partitions": {
        "type": int,
        **_required_option("number of partitions of the new log"),
    },
    "--batch-table": _required_option("address of the upsert table"),
    "--stream-table": _required_option("address of the insert-only table"),
    "--work-dir": _required_option(
        "this job's own shared folder for progress and quarantines"
    ),
    "--out": _required_option("folder of the job's result table"),
    "--snapshot": _required_option(
        "folder that holds the six stores as Parquet tables"
    ),
    "--save": {
        "help": "new folder to write the rows to as Parquet, instead of showing some"
    },
    "--folder": {"default": DEFAULT_FOLDER, "help": "the posts' folder in the archive"},
    "--label": _required_option(
        "name of this load, such as its date; each is taken only once"
    ),
    "--scale-decimals": _flag_option("read a follower count of 1.5k as 1500, not as 1"),
    "--on-conflict": {
        "choices": ["ignore", "error"],
        "default": "ignore",
        "help": "whether a null or repeated id is recorded and passed over, or stops the stream",
    },
    "--first-day": {"type": date.fromisoformat, "help": "first UTC day to store"},
    "--last-day": {"type": date.fromisoformat, "help": "last UTC day to store"},
    "--start": {
        "choices": ["earliest", "latest"],
        "default": "latest",
        "help": "where the first run begins; later runs resume",
    },
    "--interval": {"type": int, "help": "seconds between batches"},
    "--max-rate": {
        "type": int,
        "help": "most messages to take per second of the interval",
    },
    "--until-drained": _flag_option("work off what the log holds, then stop"),
    "monitor": {"choices": sorted(_MONITORS)},
    "result": {"choices": sorted(_RESULTS)},
    "kind": {"choices": ["requests", "rows", "messages", "objects", "lines"]},
    "plan": {
        "choices": sorted(discover_plans()),
        "metavar": "plan",
        "help": "see the plans command",
    },
}
_ARCHIVE_OPTIONS = ("--archive", "--folder")
_STORE_OPTIONS = (
    "--requests",
    "--log",
    *_ARCHIVE_OPTIONS,
    "--batch-table",
    "--stream-table",
)
_STREAM_OPTIONS = (
    "--log",
    "--work-dir",
    "--start",
    "--interval",
    "--max-rate",
    "--until-drained",
)


class CommandContext(argparse.Namespace):
    """Parsed command arguments, with helpers to open the stores they refer to."""

    @property
    def spark(self) -> SparkSession:
        return build_session(f"postyard {self.command}")

    def read_requests(self) -> DataFrame:
        return self.spark.read.schema(REQUEST).parquet(
            self.requests, recursiveFileLookup=True
        )

    def read_source(self) -> DataFrame:
        return addresses.read_source_table(self.spark, self.source)

    def open_log(self) -> Log:
        return addresses.open_log(self.spark, self.log)

    def open_target_log(self) -> Log:
        return addresses.open_log(self.spark, self.target_log)

    def open_archive(self) -> UpsertTarget:
        return addresses.open_archive(self.spark, self.archive, self.folder)

    def open_records(self) -> Store:
        return _require_existing(
            addresses.open_records(self.spark, self.archive, self.folder)
        )

    def open_batch_table(self) -> UpsertTarget:
        return addresses.open_batch_table(self.spark, self.batch_table)

    def open_stream_table(self) -> InsertTarget:
        return addresses.open_stream_table(self.spark, self.stream_table)

    def quarantines(self) -> stores.QuarantineTables:
        return stores.QuarantineTables(self.spark, self.work_dir)

    def subscription(self) -> Subscription:
        checkpoint = f"{self.work_dir}/checkpoint"
        return Subscription(
            checkpoint, self.start, self.interval, self.max_rate, self.until_drained
        )

    def deliver(self, df: DataFrame) -> None:
        if self.save:
            df.write.parquet(self.save)
        else:
            df.show(truncate=40)


_Store = TypeVar("_Store")
_Command = Callable[[CommandContext], None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _require_existing(store: _Store) -> _Store:
    """Exit if a file-backed input was never written, which usually means a mistyped path."""
    if isinstance(store, FileTable) and not store.is_written():
        raise SystemExit(f"Nothing has been written to {store.path}.")
    return store


@_register_command("ingest", "--requests", "--log", "--work-dir")
def _ingest(call: CommandContext) -> None:
    """Validate requests, publish the valid ones and quarantine the rest."""
    ingest.ingest_requests(
        call.read_requests(), call.open_log(), call.quarantines().requests
    )


@_register_command("publish-source", "--source", "--log", "--work-dir", "--label")
def _publish_source(call: CommandContext) -> None:
    """Validate the whole upstream table and publish its valid rows."""
    targets = call.open_log(), call.quarantines().rows
    if not ingest.publish_source_table(call.read_source(), *targets, call.label):
        print(
            f"Skipped: the log already holds the load {call.label!r}. Use a new --label."
        )


@_register_command("archive", "--log", *_ARCHIVE_OPTIONS, "--work-dir")
def _archive(call: CommandContext) -> None:
    """Merge messages received since the last run into the archive."""
    dead_letters = call.quarantines().messages
    checkpoint = f"{call.work_dir}/checkpoint"
    archive.refresh_archive(
        call.open_log(), call.open_archive(), dead_letters, checkpoint, call.folder
    )


@_register_command(
    "batch-clean", *_ARCHIVE_OPTIONS, "--batch-table", "--work-dir", "--scale-decimals"
)
def _batch_clean(call: CommandContext) -> None:
    """Clean and load the archive, or a folder or glob of JSON files, into the upsert table."""
    targets = call.open_batch_table(), call.quarantines().objects
    load.batch_clean(call.open_records(), *targets, call.folder, call.scale_decimals)


@_register_command(
    "load-json", "--files", "--batch-table", "--work-dir", "--scale-decimals"
)
def _load_json(call: CommandContext) -> None:
    """Clean and upsert JSON Lines files. The last file by name, not by age, takes precedence."""
    targets = call.open_batch_table(), call.quarantines().lines
    load.load_json_lines(
        read_json_lines(call.spark, call.files), *targets, call.scale_decimals
    )


@_register_command(
    "catch-up", *_ARCHIVE_OPTIONS, "--stream-table", "--work-dir", "--scale-decimals"
)
def _backfill_posts(call: CommandContext) -> None:
    """Backfill archived posts that are missing from the insert-only table."""
    targets = call.open_stream_table(), call.quarantines().objects
    load.catch_up(call.open_records(), *targets, call.folder, call.scale_decimals)


@_register_command("all", *_STORE_OPTIONS, "--work-dir")
def _run_all(call: CommandContext) -> None:
    """Run the pipeline end to end, from requests to both tables."""
    targets = call.open_archive(), call.open_batch_table(), call.open_stream_table()
    system.requests_to_tables(
        call.read_requests(), call.open_log(), *targets, call.work_dir, call.folder
    )


@_register_command(
    "stream-load",
    *_STREAM_OPTIONS,
    "--stream-table",
    "--on-conflict",
    "--scale-decimals",
)
def _stream_load(call: CommandContext) -> None:
    """Stream every post's first message into the insert-only table."""
    job = InsertOnlyLoad(
        call.spark,
        call.open_stream_table(),
        call.work_dir,
        on_conflict=call.on_conflict,
        keep_figures=True,
        scale_decimals=call.scale_decimals,
    )
    job.start(call.open_log(), call.subscription()).awaitTermination()


@_register_command(
    "stream-upsert", *_STREAM_OPTIONS, "--batch-table", "--scale-decimals"
)
def _stream_upsert(call: CommandContext) -> None:
    """Stream every post's latest message into the upsert table."""
    targets = call.open_batch_table(), call.quarantines().messages
    query = upsert_stream(
        call.open_log(), *targets, call.subscription(), call.scale_decimals
    )
    query.awaitTermination()


@_register_command("republish", *_STREAM_OPTIONS, "--target-log", "--scale-decimals")
def _republish(call: CommandContext) -> None:
    """Clean every message and stream it to the target log."""
    logs = call.open_log(), call.open_target_log()
    republish_stream(*logs, call.subscription(), call.scale_decimals).awaitTermination()


@_register_command("drop-retries", *_STREAM_OPTIONS, "--target-log")
def _deduplicate_retries(call: CommandContext) -> None:
    """Stream messages to the target log, deduplicating sender retries."""
    job = RetryDeduplicator(
        call.spark, call.open_target_log(), f"{call.work_dir}/memory"
    )
    job.start(call.open_log(), call.subscription()).awaitTermination()


@_register_command("repartition", "--log", "--out", "--partitions")
def _repartition(call: CommandContext) -> None:
    """Copy messages received since the last run to a log partitioned by post id."""
    target = PartitionedLog(call.spark, call.out)
    repartition.repartition_log(call.open_log(), target, call.partitions)


@_register_command("monitor", "monitor", *_STREAM_OPTIONS, "--out")
def _monitor(call: CommandContext) -> None:
    """Run a streaming monitor that maintains a table of metrics or alerts."""
    job = _MONITORS[call.monitor](call.spark, call.out)
    job.start(call.open_log(), call.subscription()).awaitTermination()


@_register_command("delivery", *_STREAM_OPTIONS, "--requests", "--out")
def _track_delivery(call: CommandContext) -> None:
    """Track delivery by matching the request stream against the log."""
    feeds = stores.open_request_feed(call.spark, call.requests), call.open_log()
    RequestDelivery(call.spark, call.out).start(
        *feeds, call.subscription()
    ).awaitTermination()


@_register_command("history", "--log", "--out", "--first-day", "--last-day")
def _build_history(call: CommandContext) -> None:
    """Backfill the cleaned message history, optionally limited to a date range."""
    table = history.message_history(call.spark, call.out)
    history.backfill_history(
        call.open_log().read(), table, call.first_day, call.last_day
    )


@_register_command("versions", "--log", "--out")
def _rebuild_versions(call: CommandContext) -> None:
    """Rebuild the version history of every post."""
    history.rebuild_versions(
        call.open_log().read(), history.version_history(call.spark, call.out)
    )


@_register_command("export", "--batch-table", "--out")
def _export(call: CommandContext) -> None:
    """Export the upsert table as JSON Lines partitioned by category, and print the output paths."""
    export = exports.get_category_export_table(call.spark, call.out)
    exports.export_by_category(
        _require_existing(call.open_batch_table()).read(), export
    )
    print(*export.current_folders())


@_register_command("post-tags", "--stream-table", "--out")
def _export_post_tags(call: CommandContext) -> None:
    """Unnest the tag arrays into a table with one row per post and tag."""
    posts = _require_existing(call.open_stream_table()).read()
    exports.unnest_tags(posts, exports.post_tags(call.spark, call.out))


@_register_command("pack-archive", *_ARCHIVE_OPTIONS, "--out")
def _pack_archive(call: CommandContext) -> None:
    """Compact the archived objects into a few large files, and print the output path."""
    compacted = archive.compacted_archive(call.spark, call.out)
    archive.compact_archive(call.open_records().read(), compacted, call.folder)
    print(*compacted.current_folders())


@_register_command("backfill-tags", "--stream-table")
def _backfill_tags(call: CommandContext) -> None:
    """Recompute the tag columns of a file-backed insert-only table."""
    load.backfill_tag_columns(
        _require_existing(stores.stream_table(call.spark, call.stream_table))
    )


@_register_command("compact", *_ARCHIVE_OPTIONS, "--batch-table", "--stream-table")
def _compact(call: CommandContext) -> None:
    """Compact each file-backed store, and print the folders to retain."""
    for store in call.open_archive(), call.open_batch_table(), call.open_stream_table():
        if isinstance(store, FileTable):
            _require_existing(store).compact()
            print(*store.current_folders())


@_register_command("read", "result", "--out", "--save")
def _read(call: CommandContext) -> None:
    """Show or save the result table of a monitor or another job."""
    call.deliver(_RESULTS[call.result](call.spark, call.out).read())


@_register_command("quarantine", "kind", "--work-dir", "--save")
def _report_quarantine(call: CommandContext) -> None:
    """Show or save a job's quarantined records with their rejection reasons."""
    call.deliver(getattr(call.quarantines(), call.kind).read())


@_register_command("snapshot", "--source", *_STORE_OPTIONS, "--snapshot")
def _snapshot(call: CommandContext) -> None:
    """Snapshot the six stores into a new folder as input for the plan command."""
    # Copy downstream stores first, so that every row's upstream record is also in the snapshot.
    readers = {
        "stream_posts": call.open_stream_table().read,
        "batch_posts": call.open_batch_table().read,
        "archive_objects": call.open_archive().read,
        "post_messages": call.open_log().read,
        "post_requests": call.read_requests,
        "source_posts": call.read_source,
    }
    for table, read in readers.items():
        snapshot.save(read(), call.snapshot, table)


@_register_command("plan", "plan", "--snapshot", "--save")
def _run_plan(call: CommandContext) -> None:
    """Run a report, a model or a dry run of a job against a system snapshot."""
    call.deliver(discover_plans()[call.plan](call.spark, call.snapshot))


@_register_command("plans")
def _list_plans(call: CommandContext) -> None:
    """List the available plans with their descriptions."""
    docs = {name: inspect.getdoc(plan) for name, plan in discover_plans().items()}
    print(
        "\n\n".join(
            f"{name}\n{textwrap.indent(text, '    ')}" for name, text in docs.items()
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="postyard",
        description=__doc__,
        epilog=addresses.__doc__.replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    call = parser.parse_args(argv, CommandContext())
    handler, _ = _COMMANDS[call.command]
    handler(call)
