"""Structured job logging, using the messages and fields that the monitoring queries expect."""

import json
import logging
import secrets
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from types import TracebackType
from typing import Self

RUN_STARTED = "run started"
STEP_FINISHED = "step finished"
STEP_SKIPPED = "step skipped"
RUN_FINISHED = "run finished"
RUN_ABORTED = "run aborted"

# Resource (type, name) shared by all alert jobs. Other jobs log as ("job", <job name>).
ALERT_SERVICE = ("service", "alerts")

logger = logging.getLogger("spend_ledger")


@dataclass(frozen=True)
class LogLine:
    """A log entry that has not yet been assigned an ID or timestamp."""

    severity: str
    message: str
    run_id: str | None = None
    resource: tuple[str | None, str | None] = (None, None)
    fields: dict = field(default_factory=dict)
    error: BaseException | None = None

    def as_row(self, log_id: int, deployment_id: int, logged_at: datetime) -> dict:
        """Return the entry as a JSON-serializable dict matching the `job_logs` schema."""
        trace_fields = (
            {"stack_trace": "".join(traceback.format_exception(self.error)).rstrip()}
            if self.error
            else {}
        )
        return {
            "log_id": log_id,
            "deployment_id": deployment_id,
            "ts": logged_at.isoformat(),
            "received_at": logged_at.isoformat(),
            "resource_type": self.resource[0],
            "resource_name": self.resource[1],
            "severity": self.severity,
            "message": self.message,
            "run_id": self.run_id,
            "json_fields": json.dumps(self.fields | trace_fields, default=str),
        }


LogSink = Callable[[LogLine], None]


class RunLog:
    """Logs a run's start, steps and completion or failure under a single run ID.

    Use it as a context manager; exceptions are logged and propagated. Entries go to `logger` and,
    regardless of the logger's level, to `sink`.
    """

    def __init__(
        self,
        batch_name: str,
        resource: tuple[str, str] | None = None,
        sink: LogSink | None = None,
        **fields: object
    ) -> None:
        self.batch_name = batch_name
        self.resource = resource or ("job", batch_name)
        self.run_id = str(uuid.uuid4())
        self._sink = sink
        self._start_fields = fields
        self._end_fields: dict[str, object] = {}

    def __enter__(self) -> Self:
        return self.start()

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        exc_tb: TracebackType | None,
    ) -> None:
        self.end(error)

    def start(self) -> Self:
        """Log the start of the run."""
        self._emit(logging.INFO, RUN_STARTED, self._start_fields)
        return self

    def end(self, error: BaseException | None = None) -> None:
        """Log the run as finished, or as aborted if `error` is given."""
        if error is None:
            self._emit(logging.INFO, RUN_FINISHED, self._end_fields)
        else:
            self._emit(logging.ERROR, RUN_ABORTED, _get_error_fields(error), error)

    def report(self, **fields: object) -> None:
        """Add fields to the final log entry of a successful run."""
        self._end_fields |= fields

    def step(self, operation: str, **fields: object) -> None:
        """Log a completed step and its metrics."""
        self._emit(logging.INFO, STEP_FINISHED, {"operation": operation, **fields})

    def skipped(self, operation: str, reason: str) -> None:
        """Log a warning that a step was skipped."""
        self._emit(
            logging.WARNING, STEP_SKIPPED, {"operation": operation, "reason": reason}
        )

    def warning(self, message: str, **fields: object) -> None:
        """Log a warning without stopping the run."""
        self._emit(logging.WARNING, message, fields)

    def error(self, message: str, error: BaseException, **fields: object) -> None:
        """Log a non-fatal error."""
        self._emit(logging.ERROR, message, fields | _get_error_fields(error))

    def _emit(
        self, level: int, message: str, fields: dict, error: BaseException | None = None
    ) -> None:
        fields = {"batch_name": self.batch_name, **fields}
        context = {
            "event": message,
            "run_id": self.run_id,
            "resource": self.resource,
            "fields": fields,
        }
        logger.log(level, "%s: %s", message, fields, extra=context, exc_info=error)
        if self._sink:
            self._sink(
                LogLine(
                    logging.getLevelName(level),
                    message,
                    self.run_id,
                    self.resource,
                    fields,
                    error,
                )
            )


class JsonLineFormatter(logging.Formatter):
    """Formats a `RunLog` record as a single JSON line matching the `job_logs` schema."""

    def __init__(self, deployment_id: int = 0) -> None:
        super().__init__()
        self.deployment_id = deployment_id

    def format(self, record: logging.LogRecord) -> str:
        context = {
            name: getattr(record, name)
            for name in ("run_id", "resource", "fields")
            if hasattr(record, name)
        }
        error = record.exc_info[1] if record.exc_info else None
        line = LogLine(
            record.levelname,
            getattr(record, "event", record.getMessage()),
            error=error,
            **context
        )
        logged_at = datetime.fromtimestamp(record.created, UTC)
        return json.dumps(
            line.as_row(secrets.randbits(63), self.deployment_id, logged_at)
        )


def _get_error_fields(error: BaseException) -> dict[str, str]:
    return {"error_type": type(error).__name__, "error_detail": str(error)}
