"""Statistical comparison of the arms: sample-ratio check, t-tests, z-test, bootstrap.

Spark reduces the data to a few sufficient statistics per arm (counts, sums,
variances); only the final tail probability of a one-row table is evaluated
by a small pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import cents, money, safe_ratio, utc_date
from cohortlab.functions.distributions import chi_square_upper_p, normal_two_sided_p, student_t_two_sided_p
from cohortlab.operators.population import assignment_pairs

TARGET, CONTROL = "target", "control"
#: When the coupon test began.
TEST_START = "2026-03-02T00:00:00Z"


def sample_ratio_check(assignments: DataFrame) -> DataFrame:
    """Chi-square test of the assignment list's arm sizes against an equal split."""
    sizes = assignment_pairs(assignments).groupBy("arm").agg(F.count(F.lit(1)).alias("customers"))
    everyone = Window.partitionBy()
    k = F.count(F.lit(1)).over(everyone)
    expected = F.sum("customers").over(everyone) / k
    with_expected = sizes.select("arm", "customers", expected.alias("expected_customers"), k.alias("_k"))
    chi = F.sum(
        (F.col("customers") - F.col("expected_customers")) ** 2 / F.col("expected_customers")
    ).over(everyone)
    return (
        with_expected.withColumn("chi_square", chi)
        .withColumn(
            "p_value",
            F.when(F.col("_k") > 1, chi_square_upper_p(F.col("chi_square"), (F.col("_k") - 1).cast("double"))),
        )
        .select("arm", "customers", "expected_customers", "chi_square", "p_value")
        .orderBy("arm")
    )


def _arm_moments(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``keys``: n, mean and sample variance of ``value`` for the target and control arms."""
    out = []
    for arm, tag in ((TARGET, "t"), (CONTROL, "c")):
        v = F.when(F.col("arm") == F.lit(arm), F.col(value))
        out += [F.count(v).alias(f"n_{tag}"), F.avg(v).alias(f"mean_{tag}"), F.var_samp(v).alias(f"v_{tag}")]
    return df.groupBy(*keys).agg(*out)


def welch_t_test(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Welch two-sample t-test of ``value`` per group of ``keys``, target against control; nulls ignored."""
    return _welch(_arm_moments(df.where(F.col(value).isNotNull()), value, keys), keys)


def _welch(m: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The test on numbers, means and variances of both arms, as ``_arm_moments`` returns them."""
    se_t = F.col("v_t") / F.col("n_t")
    se_c = F.col("v_c") / F.col("n_c")
    se2 = se_t + se_c
    valid = (F.col("n_t") >= 2) & (F.col("n_c") >= 2) & ((F.col("v_t") > 0) | (F.col("v_c") > 0))
    diff = F.col("mean_t") - F.col("mean_c")
    t = F.when(valid, diff / F.sqrt(se2))
    dof = F.when(valid, se2 * se2 / (se_t * se_t / (F.col("n_t") - 1) + se_c * se_c / (F.col("n_c") - 1)))
    return m.select(
        *keys,
        F.col("n_t").alias("n_target"),
        F.col("n_c").alias("n_control"),
        F.col("mean_t").alias("mean_target"),
        F.col("mean_c").alias("mean_control"),
        diff.alias("diff"),
        t.alias("t_stat"),
        dof.alias("df"),
    ).withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("df")))


def revenue_per_customer_ttest(rollup: DataFrame) -> DataFrame:
    """Welch t-test of spend per buyer (customer_rollup revenue), target vs control."""
    return welch_t_test(rollup, "revenue")


def ticket_ttest(xo: DataFrame) -> DataFrame:
    """Welch t-test of order amount over order rows, target vs control."""
    return welch_t_test(xo, "amount")


def revenue_per_customer_cuped(rollup: DataFrame, past_orders: DataFrame, test_start: str = TEST_START) -> DataFrame:
    """Spend per buyer compared between the arms after removing what spend before the test explains.

    theta, the slope of revenue on earlier spend over both arms, scales each buyer's deviation from the mean
    earlier spend; the Welch test then runs on the remainder.
    """
    earlier = (
        past_orders.where(F.col("ordered_at") < F.lit(test_start).cast("timestamp"))
        .groupBy("customer_id")
        .agg(F.sum(cents("order_total_amount")).alias("_cents"))
    )
    buyers = (
        rollup.where(F.col("revenue").isNotNull() & F.col("arm").isin(TARGET, CONTROL))
        .join(earlier, "customer_id", "left")
        .select("arm", F.col("revenue").alias("y"), money(F.coalesce("_cents", F.lit(0))).alias("x"))
    )
    slope = F.when(F.var_samp("x") > 0, F.try_divide(F.covar_samp("x", "y"), F.var_samp("x")))
    moments = [F.coalesce(slope, F.lit(0.0)).alias("theta"), F.avg("x").alias("mean_x")]
    for arm, tag in ((TARGET, "t"), (CONTROL, "c")):
        x, y = (F.when(F.col("arm") == arm, F.col(c)) for c in "xy")
        moments += [F.count(y).alias(f"n_{tag}"), F.covar_samp(x, y).alias(f"vxy_{tag}")]
        moments += [of(c).alias(f"{name}{n}_{tag}") for name, of in (("mean", F.avg), ("v", F.var_samp)) for n, c in (("x", x), ("y", y))]
    theta = F.col("theta")
    # What is left of spend has the mean and variance that follow from those of both spends and their covariance.
    left = buyers.agg(*moments).select(
        "*",
        *[(F.col(f"meany_{tag}") - theta * (F.col(f"meanx_{tag}") - F.col("mean_x"))).alias(f"mean_{tag}") for tag in "tc"],
        *[F.greatest(F.col(f"vy_{tag}") - 2 * theta * F.col(f"vxy_{tag}") + theta**2 * F.col(f"vx_{tag}"), 0 * F.col(f"vy_{tag}")).alias(f"v_{tag}") for tag in "tc"],
    )
    error = lambda v: F.sqrt(F.try_divide(f"{v}_t", "n_t") + F.try_divide(f"{v}_c", "n_c"))
    raw = [theta, (F.col("meany_t") - F.col("meany_c")).alias("diff_raw"), error("vy").alias("se_raw"), error("v").alias("se")]
    return _welch(left.select("n_t", "n_c", "mean_t", "mean_c", "v_t", "v_c", *raw), ["theta", "diff_raw", "se_raw", "se"]).select(
        "n_target", "n_control", "theta", "diff_raw", "se_raw", "diff", "se", "t_stat", "df", "p_value"
    )


def daily_lift_sequential_test(sample: DataFrame, xo: DataFrame, error: float = 0.05) -> DataFrame:
    """Lift in spend per sampled customer up to each day, with bounds that hold at every day at once.

    The bounds are those of a mixture martingale over normal alternatives, so looking every day and stopping at
    the first significant one keeps the error rate.  The squared spends behind the variance grow by what each
    customer's purchase adds, so no day repeats the work of the days before.
    """
    days = (
        xo.where(F.col("ordered_at").isNotNull())
        .groupBy("customer_id", "arm", utc_date("ordered_at").alias("day"))
        .agg(money(F.coalesce(F.sum(cents("amount")), F.lit(0))).alias("spent"))
    )
    before = Window.partitionBy("customer_id", "arm").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    added = days.withColumn("squares", F.col("spent") * (F.col("spent") + 2 * F.coalesce(F.sum("spent").over(before), F.lit(0.0))))
    arms = ((TARGET, "t"), (CONTROL, "c"))
    per_day = added.groupBy("day").agg(
        *[F.sum(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{tag}") for arm, tag in arms for c in ("spent", "squares")]
    )
    span = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    sizes = sample.agg(*[F.count_if(F.col("arm") == arm).alias(f"n_{tag}") for arm, tag in arms])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0.0)).alias(c)
    table = span.select(F.explode(F.sequence("a", "b")).alias("day")).join(per_day, "day", "left")
    table = table.select("day", *[total(f"{c}_{tag}") for _, tag in arms for c in ("spent", "squares")]).crossJoin(sizes)

    def variance(tag: str) -> Column:
        """Of the arm's mean spend."""
        n = F.col(f"n_{tag}")
        around = F.col(f"squares_{tag}") - F.try_divide(F.col(f"spent_{tag}") ** 2, n)
        return F.when(n > 1, F.try_divide(F.greatest(around, F.lit(0.0)), n * (n - 1)))

    v = F.col("v")
    reach = F.sqrt(v * F.log(v / F.lit(error**2)))
    p = F.least(F.lit(1.0), F.sqrt(v) * F.exp(-(F.col("lift") ** 2) / (2 * v)))
    return (
        table.select(
            "day", F.try_divide("spent_t", "n_t").alias("mean_target"), F.try_divide("spent_c", "n_c").alias("mean_control"),
            (variance("t") + variance("c") + 1).alias("v"),
        )
        .withColumn("lift", F.col("mean_target") - F.col("mean_control"))
        .withColumn("p_value", F.when(v.isNotNull(), F.min(p).over(so_far)))
        .select(
            "day", "mean_target", "mean_control", "lift", (F.col("lift") - reach).alias("lift_low"), (F.col("lift") + reach).alias("lift_high"),
            "p_value", (F.col("p_value") < error).alias("stop"),
        )
    )


def sampled_spend(sample: DataFrame, xo: DataFrame) -> DataFrame:
    """Per sampled (customer, arm): spend during the test, 0 for customers who never ordered."""
    spent = xo.groupBy("customer_id", "arm").agg(F.sum(cents("amount")).alias("_cents"))
    return sample.select("customer_id", "arm").join(spent, ["customer_id", "arm"], "left").select(
        "customer_id", "arm", money(F.coalesce(F.col("_cents"), F.lit(0))).alias("spend")
    )


def sampled_spend_ttest(sample: DataFrame, xo: DataFrame) -> DataFrame:
    """Welch t-test of spend per *sampled* customer (non-buyers count as 0): the coupon's whole effect."""
    return welch_t_test(sampled_spend(sample, xo), "spend")


def segment_lift_scan(
    sample: DataFrame, xo: DataFrame, consumers: DataFrame, past_orders: DataFrame, test_start: str = TEST_START
) -> DataFrame:
    """Welch t-test of spend per sampled customer in every segment, with false discoveries controlled.

    Segments are known before the test: the consumer's language, and the platform and district of the
    customer's last order before it (null when unknown).  q_value is the Benjamini-Hochberg adjustment over
    the segments of all dimensions; ranking them takes one task, which sees one row per segment.
    """
    languages = consumers.dropDuplicates(["customer_id"]).select("customer_id", "language")
    last = F.max_by(F.struct("origin_platform", "delivery_address_district"), F.struct("ordered_at", "order_no"))
    habits = (
        past_orders.where(F.col("customer_id").isNotNull() & (F.col("ordered_at") < F.lit(test_start).cast("timestamp")))
        .groupBy("customer_id")
        .agg(last.alias("_last"))
    )
    segments = {"language": "language", "platform": "_last.origin_platform", "district": "_last.delivery_address_district"}
    observed = (
        sampled_spend(sample, xo)
        .join(languages, "customer_id", "left")
        .join(habits, "customer_id", "left")
        .select("arm", "spend", F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("segment")) for d, c in segments.items()])))
    )
    tests = welch_t_test(observed, "spend", ["dimension", "segment"])
    by_p = Window.orderBy(F.asc_nulls_last("p_value"), "dimension", "segment")
    ranked = tests.select("*", F.row_number().over(by_p).alias("_rank"), F.count("p_value").over(Window.partitionBy()).alias("_tests"))
    later = Window.orderBy("_rank").rowsBetween(0, Window.unboundedFollowing)
    q_value = F.least(F.lit(1.0), F.min(F.col("p_value") * F.col("_tests") / F.col("_rank")).over(later))
    return ranked.withColumn("q_value", F.when(F.col("p_value").isNotNull(), q_value)).select(
        "dimension", "segment", "n_target", "n_control", "mean_target", "mean_control", "diff", "p_value", "q_value"
    )


def profile_balance(sample: DataFrame, consumers: DataFrame, feature: str = "language") -> DataFrame:
    """Balance of a consumer attribute across the sampled arms.

    Per (value, arm): sampled customers and their share of the arm; chi_square
    and p_value test independence of arm and value (null, from a missing
    consumer or field, is a value).  A randomised test should show no
    dependence.
    """
    people = consumers.dropDuplicates(["customer_id"]).select("customer_id", F.col(feature).alias("value"))
    cells = (
        sample.select("customer_id", "arm")
        .join(people, "customer_id", "left")
        .groupBy("value", "arm")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    everyone = Window.partitionBy()
    by_arm = Window.partitionBy("arm")
    by_value = Window.partitionBy("value")
    total = F.sum("customers").over(everyone)
    expected = F.sum("customers").over(by_arm) * F.sum("customers").over(by_value) / total
    scored = cells.select(
        "value",
        "arm",
        "customers",
        (F.col("customers") / F.sum("customers").over(by_arm)).alias("share_of_arm"),
        expected.alias("_expected"),
    )
    # Cells absent from the table count as 0 observed against their expectation.
    arms = F.size(F.collect_set("arm").over(everyone))
    values = F.size(F.collect_set(F.coalesce(F.col("value").cast("string"), F.lit("\u0000"))).over(everyone))
    stats = scored.select(
        "*",
        F.sum((F.col("customers") - F.col("_expected")) ** 2 / F.col("_expected")).over(everyone).alias("_chi_seen"),
        F.sum(F.col("_expected")).over(everyone).alias("_exp_seen"),
        F.sum("customers").over(everyone).alias("_n"),
        ((arms - 1) * (values - 1)).alias("_dof"),
    )
    chi = F.col("_chi_seen") + (F.col("_n") - F.col("_exp_seen"))
    return stats.select(
        F.col("value").alias(feature),
        "arm",
        "customers",
        "share_of_arm",
        chi.alias("chi_square"),
        F.when(F.col("_dof") > 0, chi_square_upper_p(chi, F.col("_dof").cast("double"))).alias("p_value"),
    ).orderBy(F.asc_nulls_last(feature), "arm")


def repeat_rate_ztest(rollup: DataFrame) -> DataFrame:
    """Two-proportion z-test of the repeat-buyer share, target vs control (one rollup row per buyer)."""
    return two_proportion_ztest(rollup.withColumn("_one", F.lit(1)), "_one", "is_repeat").withColumnsRenamed(
        {"x_target": "repeat_target", "x_control": "repeat_control"}
    )


def two_proportion_ztest(counts: DataFrame, n_col: str, x_col: str) -> DataFrame:
    """Two-proportion z-test, target vs control, from per-arm totals ``n_col`` and successes ``x_col``."""
    aggs = []
    for arm, tag in ((TARGET, "t"), (CONTROL, "c")):
        in_arm = F.col("arm") == F.lit(arm)
        aggs += [
            F.coalesce(F.sum(F.when(in_arm, F.col(n_col))), F.lit(0)).alias(f"n_{tag}"),
            F.coalesce(F.sum(F.when(in_arm, F.col(x_col))), F.lit(0)).alias(f"x_{tag}"),
        ]
    s = counts.agg(*aggs)
    has_both = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    rate_diff = F.try_divide("x_t", "n_t") - F.try_divide("x_c", "n_c")
    pooled = F.try_divide(F.col("x_t") + F.col("x_c"), F.col("n_t") + F.col("n_c"))
    ok = has_both & (pooled > 0) & (pooled < 1)
    z = F.when(ok, rate_diff / F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "n_t") + F.try_divide(F.lit(1), "n_c"))))
    return s.select(
        F.col("n_t").cast("bigint").alias("n_target"),
        F.col("n_c").cast("bigint").alias("n_control"),
        F.col("x_t").cast("bigint").alias("x_target"),
        F.col("x_c").cast("bigint").alias("x_control"),
        rate_diff.alias("rate_diff"),
        z.alias("z_stat"),
    ).withColumn("p_value", normal_two_sided_p(F.col("z_stat")))


def conversion_ztest(conversion: DataFrame) -> DataFrame:
    """Two-proportion z-test of the share of sampled customers who ordered (arm_conversion), target vs control."""
    return two_proportion_ztest(conversion, "sampled", "buyers").withColumnsRenamed(
        {"x_target": "buyers_target", "x_control": "buyers_control"}
    )


def _poisson_one_weight(u: Column, max_k: int = 16) -> Column:
    """Inverse CDF of Poisson(1) at the uniform ``u``: the bootstrap weight of one draw."""
    expr = F.lit(max_k)
    cdf, pmf = [], math.exp(-1.0)
    total = 0.0
    for k in range(max_k):
        total += pmf
        cdf.append(total)
        pmf /= k + 1
    for k in reversed(range(max_k)):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_lift_ci(
    rollup: DataFrame, replicates: int = 1000, seed: int = 25, confidence: float = 0.95
) -> DataFrame:
    """Poisson bootstrap confidence interval of mean spend per buyer, target minus control.

    Each buyer gets, in every replicate, an independent Poisson(1) weight drawn
    from a hash of (seed, customer, arm) and the replicate, which approximates
    resampling buyers with replacement and is repeatable.  Replicates are
    generated inside the scan and aggregated map-side, so only
    arms x replicates partial sums are shuffled.
    """
    buyers = rollup.where(F.col("revenue").isNotNull() & F.col("arm").isin(TARGET, CONTROL)).select(
        F.xxhash64(F.lit(seed), "customer_id", "arm").alias("_buyer"), "arm", cents("revenue").alias("_cents")
    )
    # Replicate -1 carries weight 1 for every buyer: the point estimate.
    draws = buyers.select(
        "_buyer", "arm", "_cents", F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("replicate")
    )
    bits = F.xxhash64("_buyer", "replicate")
    u = F.pmod(bits, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    weight = F.when(F.col("replicate") < 0, F.lit(1)).otherwise(_poisson_one_weight(u))
    weighted = draws.select("arm", "replicate", "_cents", weight.alias("_w"))
    per_rep = weighted.groupBy("replicate").agg(
        *[
            expr
            for arm, tag in ((TARGET, "t"), (CONTROL, "c"))
            for expr in (
                F.sum(F.when(F.col("arm") == arm, F.col("_w"))).alias(f"_w_{tag}"),
                F.sum(F.when(F.col("arm") == arm, F.col("_w") * F.col("_cents"))).alias(f"_s_{tag}"),
            )
        ]
    )
    lifts = per_rep.select(
        "replicate",
        ((safe_ratio(F.col("_s_t"), F.col("_w_t")) - safe_ratio(F.col("_s_c"), F.col("_w_c"))) / 100.0).alias("lift"),
    )
    alpha = (1.0 - confidence) / 2.0
    resampled = F.when(F.col("replicate") >= 0, F.col("lift"))
    return lifts.agg(
        F.count(resampled).alias("replicates"),
        F.max(F.when(F.col("replicate") < 0, F.col("lift"))).alias("diff"),
        F.percentile(resampled, alpha).alias("ci_low"),
        F.percentile(resampled, 1.0 - alpha).alias("ci_high"),
        F.stddev_samp(resampled).alias("std_error"),
    ).select(
        F.col("replicates").cast("bigint"), "diff", "ci_low", "ci_high", "std_error", F.lit(confidence).alias("confidence")
    )
