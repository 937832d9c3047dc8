"""Test JSON validation of uploads and logs, which are untrusted external input. The malformed samples are synthetic."""

import json

from spend_ledger.plans.listings.queries import (
    snapshot_upload_load,
    snapshot_upload_rejects,
)
from spend_ledger.plans.monitoring.queries import log_format_audit
from tests.support import LAST_RUN_AT, by, listed, make_log_line

UNCLOSED_JSON = json.dumps(listed()).removesuffix("}")
# Whether appending each suffix to UNCLOSED_JSON produces a well-formed object.
VALIDITY_BY_SUFFIX = {
    "}": True,
    ', "end": true}': True,
    ', "extra": {"a": 1, "a": 2}}': True,
    '}, {"end": true}]} junk': False,
    "} {}": False,
    "": False,
}
JSON_TEXTS = {
    case_id: UNCLOSED_JSON + suffix for case_id, suffix in enumerate(VALIDITY_BY_SUFFIX)
}
MALFORMED_IDS = {
    case_id
    for case_id, is_valid in enumerate(VALIDITY_BY_SUFFIX.values())
    if not is_valid
}


def test_upload_loads_only_well_formed_json_objects(spark, landing):
    uploads = (
        {"upload_id": n, "deployment_id": n, "json_line": text}
        for n, text in JSON_TEXTS.items()
    )
    landing.add(
        "snapshot_uploads",
        (upload | {"line_no": 1, "uploaded_at": LAST_RUN_AT} for upload in uploads),
    )
    rejects_df = snapshot_upload_rejects(spark, landing.folder)
    assert by("upload_id", rejects_df, "reason") == dict.fromkeys(
        MALFORMED_IDS, "not_object"
    )
    assert (
        by("deployment_id", snapshot_upload_load(spark, landing.folder)).keys()
        == JSON_TEXTS.keys() - MALFORMED_IDS
    )


def test_log_format_audit_flags_malformed_json_fields(spark, landing):
    landing.add(
        "job_logs",
        (
            make_log_line(n, LAST_RUN_AT, deployment_id=n, json_fields=text)
            for n, text in JSON_TEXTS.items()
        ),
    )
    audit_df = log_format_audit(spark, landing.folder)
    assert by("deployment_id", audit_df, "bad_json") == {
        case_id: int(case_id in MALFORMED_IDS) for case_id in JSON_TEXTS
    }
