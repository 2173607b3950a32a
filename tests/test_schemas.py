"""Output columns and types of the jobs that downstream tables depend on."""

from __future__ import annotations

import pytest

from cohortix import jobs

EXPECTED = {
    jobs.monthly_revenue: "year_month:int,revenue:decimal(38,4)",
    jobs.revenue_growth: "year_month:int,revenue:decimal(38,4),growth:double",
    jobs.country_monthly_kpis: "country:string,year_month:int,revenue:decimal(38,4),units:bigint,lines:bigint,"
    "active_customers:bigint,anonymous_lines:bigint",
    jobs.customer_month_revenue: "customer_id:bigint,year_month:int,revenue:decimal(38,4),lines:bigint",
    jobs.cohort_retention: "cohort_month:int,year_month:int,cohort_size:bigint,retained:bigint,rate:double",
    jobs.customer_rfm: "customer_id:bigint,recency:int,frequency:bigint,revenue:decimal(38,4)",
    jobs.rfm_segments: "customer_id:bigint,score:int,segment:string",
    jobs.days_to_next_purchase: "customer_id:bigint,last_ts:timestamp_ntz,next_ts:timestamp_ntz,days_to_next:int",
    jobs.monthly_sales: "store:int,item:int,month:date,sales:bigint",
    jobs.uplift_report: "offer:string,arm_rows:bigint,conversion_rate:double,control_rate:double,"
    "conversion_uplift:double,order_uplift:double,revenue_uplift:double,revenue_per_target:double",
    jobs.campaign_holdout_split: "row_id:bigint,is_test:boolean",
    jobs.clean_subscribers: "customer_id:string,gender:string,senior_citizen:int,partner:string,dependents:string,"
    "tenure:int,phone_service:string,multiple_lines:string,internet_service:string,online_security:string,"
    "online_backup:string,device_protection:string,tech_support:string,streaming_tv:string,"
    "streaming_movies:string,contract:string,paperless_billing:string,payment_method:string,"
    "monthly_charges:decimal(18,2),total_charges:decimal(18,2),churn:int",
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda f: f.__name__)
def test_output_schema(spark, sf0001, job):
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in job(spark, sf0001).schema.fields)
    assert got == EXPECTED[job]
