"""Stateful processors for the live leaderboards: per-player and per-team state, and its updates in each micro-batch.

Input rows are pre-aggregated over the batch, so even a hot key receives only a few. A processor emits the key's
updated entry as a row whose ``kind`` is ``entry``. With ``history``, it also emits ``opening`` rows: the starting state
that `timelines` combines with the batch's scores to reconstruct the key's intermediate values.
"""

import json
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from millrace.plans.leaderboards import LONG_TERM_MS, SHORT_TERM_MS

ENTRY = "entry"
# Number of shards that a processor's keys are hashed into. Checkpointed state can only be resumed with the same value.
SHARDS = 2048


class ShardedProcessor(StatefulProcessor):
    """Base processor that Spark calls once per shard of ``keys``, because call overhead exceeds the per-key work.

    State is a map with one value per key, so a batch still reads and writes only the keys it contains.
    """

    keys: Sequence[str]
    output: str

    def apply(self, df: DataFrame) -> DataFrame:
        """Shard a streaming DataFrame by key and run this processor on it."""
        sharded = df.withColumn(
            "shard", F.pmod(F.xxhash64(*self.keys), F.lit(SHARDS))
        ).groupBy("shard")
        return sharded.transformWithState(self, self.output, "append", "none")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        rows_by_key = defaultdict(list)
        for row in rows:
            rows_by_key[tuple(row[name] for name in self.keys)].append(row)
        for state_key, key_rows in rows_by_key.items():
            yield from self.advance(state_key, key_rows)

    @abstractmethod
    def advance(self, key: tuple, rows: Sequence[Row]) -> Iterator[Row]:
        """Update one key's state with its rows from the current batch."""


class TotalScoreProcessor(ShardedProcessor):
    """Track the total score and maximum team name of each team or player, identified by the ``key`` column."""

    def __init__(self, key: str, history: bool):
        self.key = key
        self.keys = [key]
        self.history = history
        self.output = f"{key} string, kind string, team_name string, total_score bigint"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getMapState(
            ENTRY, f"{self.key} string", "team_name string, total_score bigint"
        )

    def advance(self, key: tuple, rows: Sequence[Row]) -> Iterator[Row]:
        make_row = Row(self.key, "kind", "team_name", "total_score")
        prev_state = self.state.getValue(key)
        team_name, total = prev_state or ("", 0)
        if prev_state and self.history:
            yield make_row(key[0], "opening", team_name, total)
        for row in rows:
            team_name = max(team_name, row.team_name)
            total = total + row.score
        yield make_row(key[0], "entry", team_name, total)
        self.state.updateValue(key, (team_name, total))


class TeamBucketProcessor(ShardedProcessor):
    """Track player totals per team bucket (``squad``). Bucketing keeps a large team out of a single state value.

    With ``history``, the bucket summary lists the top-scorer candidates (``rivals``) and their pre-batch totals:
    existing members who score in this batch, plus the top scorer among those who do not.
    """

    keys = ("team_id", "squad")
    output = """
        team_id string, squad int, team_name string, user_id string, player_total bigint, total bigint,
        rivals array<string>, rival_totals array<bigint>
    """

    def __init__(self, history: bool):
        self.history = history

    def init(self, handle: StatefulProcessorHandle) -> None:
        value_schema = "team_name string, user_ids array<string>, totals array<bigint>"
        self.state = handle.getMapState(
            "members", "team_id string, squad int", value_schema
        )

    def advance(self, key: tuple, rows: Sequence[Row]) -> Iterator[Row]:
        make_row = Row(
            "team_id",
            "squad",
            "team_name",
            "user_id",
            "player_total",
            "total",
            "rivals",
            "rival_totals",
        )
        team_name, *members = self.state.getValue(key) or ("", [], [])
        totals = defaultdict(int, zip(*members))
        unchanged = dict(zip(*members))
        rivals = {}
        for row in rows:
            team_name = max(team_name, row.team_name)
            totals[row.user_id] += row.score
            if self.history and row.user_id in unchanged:
                rivals[row.user_id] = unchanged.pop(row.user_id)
        if self.history and unchanged:
            rivals.update([_get_top_scorer(unchanged.items())])
        yield make_row(
            *key,
            team_name,
            *_get_top_scorer(totals.items()),
            sum(totals.values()),
            list(rivals),
            list(rivals.values()),
        )
        self.state.updateValue(key, (team_name, list(totals), list(totals.values())))


class TopScorerProcessor(ShardedProcessor):
    """Track each team's total and top scorer using the latest summary of each of its buckets."""

    keys = ("team_id",)
    fields = "team_name string, user_id string, player_total bigint, team_total bigint"
    output = f"team_id string, kind string, {fields}, rivals array<string>, rival_totals array<bigint>"

    def __init__(self, history: bool):
        self.history = history

    def init(self, handle: StatefulProcessorHandle) -> None:
        bucket_fields = "squads array<int>, best_users array<string>, best_totals array<bigint>, totals array<bigint>"
        self.state = handle.getMapState(
            ENTRY, "team_id string", f"{self.fields}, {bucket_fields}"
        )

    def advance(self, key: tuple, rows: Sequence[Row]) -> Iterator[Row]:
        make_row = Row(
            "team_id",
            "kind",
            "team_name",
            "user_id",
            "player_total",
            "team_total",
            "rivals",
            "rival_totals",
        )
        team_name, buckets = "", {}
        if prev_state := self.state.getValue(key):
            team_name = prev_state[0]
            buckets = dict(zip(prev_state[4], zip(*prev_state[5:])))
        unchanged = dict(buckets)
        for row in rows:
            team_name, buckets[row.squad] = max(team_name, row.team_name), (
                row.user_id,
                row.player_total,
                row.total,
            )
            if row.rivals:
                yield make_row(
                    key[0],
                    "opening",
                    None,
                    None,
                    None,
                    unchanged.pop(row.squad)[2],
                    row.rivals,
                    row.rival_totals,
                )
        if self.history and unchanged:
            user_id, player_total, total = _merge_bucket_summaries(unchanged.values())
            yield make_row(
                key[0], "opening", None, None, None, total, [user_id], [player_total]
            )
        team_summary = team_name, *_merge_bucket_summaries(buckets.values())
        yield make_row(key[0], "entry", *team_summary, None, None)
        self.state.updateValue(
            key, (*team_summary, list(buckets), *map(list, zip(*buckets.values())))
        )


def _get_top_scorer(players: Iterable[tuple]) -> tuple:
    """Return the ``(id, total, ...)`` tuple with the highest total, breaking ties by lowest id."""
    return min(players, key=lambda player: (-player[1], player[0]))


def _merge_bucket_summaries(
    summaries: Collection[tuple[str, int, int]],
) -> tuple[str, int, int]:
    return *_get_top_scorer(summaries)[:2], sum(total for *_, total in summaries)


class StreakEvent(NamedTuple):
    """A per-player input event for `RecentScoresProcessor`."""

    kind: str
    tick: int | None = None
    partition_id: int | None = None
    record_offset: int | None = None
    event_time_millis: int | None = None
    watermark: int | None = None
    score: int | None = None
    plays: int | None = None


class RecentScoresProcessor(ShardedProcessor):
    """Track each player's last minute of accepted scores, and the event-time markers used to drop late scores.

    Each row packs its ``events`` as a JSON list of `StreakEvent`, which Python deserializes much faster than one row
    per event. There are three values of ``kind``. A ``sum`` holds aggregated scores and is always accepted. A ``mark``
    records when the player scored in a partition, along with that partition's current watermark. A ``straggler`` is a
    late event, accepted unless a marker from an earlier batch falls between its event time and its watermark, in which
    case it is re-emitted as ``dropped``. The opening rows are the one-minute window from before the batch, plus the
    accepted late events, each with its ``tick``.
    """

    keys = ("user_id",)
    fields = "short_term_avg double, long_term_avg double"
    output = f"""
        user_id string, kind string, {fields},
        partition_id bigint, record_offset bigint, tick bigint, event_time_millis bigint, score bigint, plays bigint
    """

    def __init__(self, history: bool):
        self.history = history

    def init(self, handle: StatefulProcessorHandle) -> None:
        array_fields = ", ".join(
            f"{name} array<bigint>"
            for name in ("times", "sums", "plays", "partitions", "marks")
        )
        self.state = handle.getMapState(
            ENTRY, "user_id string", f"{self.fields}, {array_fields}"
        )

    def advance(self, key: tuple, rows: Sequence[Row]) -> Iterator[Row]:
        event_fields = (
            "partition_id",
            "record_offset",
            "tick",
            "event_time_millis",
            "score",
            "plays",
        )
        make_row = Row(
            "user_id", "kind", "short_term_avg", "long_term_avg", *event_fields
        )
        prev_state = self.state.getValue(key) or (None, None, [], [], [], [], [])
        averages, recent, markers = (
            prev_state[:2],
            dict(zip(prev_state[2], zip(*prev_state[3:5]))),
            defaultdict(set),
        )
        for partition, marker in zip(*prev_state[5:]):
            markers[partition].add(marker)

        accepted, new_markers = [], defaultdict(list)
        for event in (
            StreakEvent(**payload) for row in rows for payload in json.loads(row.events)
        ):
            time = event.event_time_millis
            if event.kind == "mark":
                new_markers[event.partition_id, event.watermark].append(time)
            elif event.kind == "straggler" and any(
                time <= marker <= event.watermark
                for marker in markers[event.partition_id]
            ):
                yield make_row(
                    key[0],
                    "dropped",
                    None,
                    None,
                    *(getattr(event, name) for name in event_fields),
                )
            else:
                accepted.append(event)
                if self.history and event.kind == "straggler":
                    yield make_row(
                        key[0],
                        "opening",
                        None,
                        None,
                        *(getattr(event, name) for name in event_fields),
                    )
        # Watermarks are monotonic, so only the latest of the markers at or before the watermark is needed.
        for (partition, watermark), times in new_markers.items():
            sorted_markers = sorted(markers[partition].union(times))
            markers[partition] = sorted_markers[
                max(sum(marker <= watermark for marker in sorted_markers) - 1, 0) :
            ]

        if accepted and self.history:
            yield from (
                make_row(key[0], "opening", *[None] * 5, time, *totals)
                for time, totals in recent.items()
            )
        if accepted:
            for event in accepted:
                score, plays = recent.get(event.event_time_millis, (0, 0))
                recent[event.event_time_millis] = (
                    score + event.score,
                    plays + event.plays,
                )
            latest = max(recent)
            recent = {
                time: totals
                for time, totals in recent.items()
                if time >= latest - LONG_TERM_MS
            }
            short_term = [
                totals
                for time, totals in recent.items()
                if time >= latest - SHORT_TERM_MS
            ]
            averages = _mean_score(short_term), _mean_score(recent.values())
            yield make_row(key[0], "entry", *averages, *[None] * len(event_fields))

        marker_rows = [
            (partition, marker)
            for partition, times in markers.items()
            for marker in times
        ]
        columns = [
            [row[column] for row in table]
            for table in (recent.values(), marker_rows)
            for column in (0, 1)
        ]
        self.state.updateValue(key, (*averages, list(recent), *columns))


def _mean_score(totals: Iterable[tuple[int, int]]) -> float:
    total_score, total_plays = map(sum, zip(*totals))
    return total_score / total_plays


class SessionTotalProcessor(StatefulProcessor):
    """Track each player's session total, closing the session after an idle timeout. Only closed sessions are emitted.

    Times are in microseconds. Each row aggregates a partial session and carries ``now``, the latest arrival time in the
    whole log. The watermark trails ``now`` by one millisecond, so rows from a lagging partition are never late.
    """

    fields = "started_at bigint, last_at bigint, scores bigint, total_score bigint"
    output = f"user_id string, {fields}"

    def __init__(self, idle_timeout_micros: int):
        self.idle = idle_timeout_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState(ENTRY, self.fields)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        rows, open_session, sessions = list(rows), self.state.get(), []
        partial_sessions = [
            (row.started_at, row.last_at, row.scores, row.total_score) for row in rows
        ]
        for session in sorted(
            [*partial_sessions, tuple(open_session)]
            if open_session
            else partial_sessions
        ):
            if sessions and session[0] < sessions[-1][1] + self.idle:
                started_at, last_at, scores, total = sessions.pop()
                session = (
                    started_at,
                    max(last_at, session[1]),
                    scores + session[2],
                    total + session[3],
                )
            sessions.append(session)

        if sessions[-1][1] + self.idle > max(row.now for row in rows):
            self.state.update(sessions[-1])
            # One timer is enough however often the session is extended: it is re-registered if it fires too early.
            if not open_session:
                self.handle.registerTimer(self._final_watermark(sessions[-1]) - 1)
            sessions.pop()
        elif open_session:
            self.state.clear()
        yield from (self._ended(key, closed_session) for closed_session in sessions)

    def handleExpiredTimer(
        self, key: tuple, timerValues, expiredTimerInfo
    ) -> Iterator[Row]:
        if open_session := self.state.get():
            watermark = timerValues.getCurrentWatermarkInMs()
            if watermark >= self._final_watermark(open_session):
                self.state.clear()
                yield self._ended(key, open_session)
            else:
                self.handle.registerTimer(
                    max(self._final_watermark(open_session) - 1, watermark + 1)
                )

    def _final_watermark(self, session: tuple) -> int:
        """Return the earliest watermark, in milliseconds, at which the session is known to be closed."""
        return (session[1] + self.idle - 1) // 1000

    @staticmethod
    def _ended(key: tuple, session: tuple) -> Row:
        return Row("user_id", "started_at", "last_at", "scores", "total_score")(
            key[0], *session
        )
