"""Pull request and code review metrics from the repository reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import percent
from forgelake.functions.payload import (
    bigint,
    double,
    explode_list,
    names,
    parse_list,
    text,
)
from forgelake.operators.grouping import summarize
from forgelake.plans.silver import Silver
from forgelake.plans.usage.tables import REPOSITORIES


def repository_pull_request_usage(silver: Silver) -> DataFrame:
    """Return daily pull request metrics per repository, including how many the assistant created and reviewed."""
    count_columns = (
        f"pull_requests_{action}{suffix}"
        for action in ("created", "reviewed")
        for suffix in ("", "_by_assistant")
    )
    columns = (
        "repository_full_name",
        *count_columns,
        "pull_requests_merged",
        "median_minutes_to_merge",
    )
    return silver.usage(REPOSITORIES, REPOSITORIES.key, *columns).select(
        REPOSITORIES.key, "report_day", *columns
    )


def review_stage_times(silver: Silver) -> DataFrame:
    """Return review stage durations by author and reviewer, unaggregated because percentiles can't be averaged."""
    fields = (
        text("authored_by"),
        text("reviewed_by"),
        bigint("qualifying_merges", "total_merged"),
        double(
            "median_minutes_to_first_review", "median_minutes_ready_to_first_review"
        ),
        double("p90_minutes_to_first_review", "p90_minutes_ready_to_first_review"),
        double("median_minutes_in_review", "median_minutes_first_to_final_review"),
        double(
            "median_minutes_waiting_to_merge", "median_minutes_final_review_to_merge"
        ),
    )
    records = silver.usage(
        REPOSITORIES,
        REPOSITORIES.key,
        "repository_full_name",
        "pull_request_review_times_json",
    )
    stages = explode_list(records, parse_list("pull_request_review_times_json"), fields)
    return stages.select(
        "repository_usage_key",
        "position",
        "report_day",
        "repository_full_name",
        *names(fields),
    )


def code_review_outcomes(silver: Silver) -> DataFrame:
    """Compute the outcome rates of the assistant's code reviews per repository.

    The rates are the share of comments addressed and the share of reviewed merges with no later human change
    request. Both are ratios of sums. Days that don't report the second outcome are excluded from its denominator.
    """
    evaluated = "assistant_review_comments_evaluated"
    addressed = "assistant_review_comments_addressed"
    reviewed = "pull_requests_merged_reviewed_by_assistant"
    no_change_request = "assistant_review_merged_no_human_change_request"
    return summarize(
        silver.usage(
            REPOSITORIES,
            "repository_full_name",
            evaluated,
            addressed,
            reviewed,
            no_change_request,
        ),
        ["repository_full_name"],
        evaluated_comments=f"sum({evaluated})",
        addressed_comments=f"sum({addressed})",
        addressed_percent=percent(f"sum({addressed})", f"sum({evaluated})"),
        no_later_human_change_request_percent=percent(
            f"sum({no_change_request})",
            f"sum(nvl2({no_change_request}, {reviewed}, NULL))",
        ),
    )
