"""Explicit schemas for the raw tables. Schema inference is avoided so codes remain strings."""

RAW_SCHEMAS = {
    "ledger": """
        entry_id bigint, contract_id bigint, contract_line bigint, line_kind string,
        status_code string, status_name string, nationality string, country_code string,
        country_name string, location_id string, location_name string, service_id string,
        service_name string, service_category string, service_category_name string,
        product_code string, product_name string, main_product_code string,
        main_product_name string, sub_product_code string, sub_product_name string,
        product_group string, product_group_name string, cmp_private string, zone_model string,
        zone_code string, zone_desc string, birth_date date, start_date date, end_date date,
        eff_end_date date, period_start date, period_end date, treat_start date, treat_end date,
        claim_date date, close_date date, net_amount decimal(18,2), claimed_amount decimal(18,2),
        retained_amount decimal(18,2), tax_amount decimal(18,2), expenses_amount decimal(18,2),
        fee_amount decimal(18,2), deductible decimal(18,2), tax_rate double, expenses_rate double,
        fee_rate double, posted_at timestamp
    """,
    "policies": """
        contract_id bigint, insured_id string, holder_id string, product_code string,
        start_date date, end_date date, eff_end_date date, paid_until date,
        apply_date timestamp_ntz, sign_date timestamp_ntz, notice_date timestamp_ntz,
        cancel_date timestamp_ntz, termination_reason string, expatriate string,
        additional_insurance string
    """,
    "persons": """
        person_id string, group_code bigint, birth_date date, nationality string, gender string
    """,
    "holder_addresses": "holder_id string, country_name string",
    "person_groups": "group_code bigint, group_name string",
    "products": """
        product_code string, product_name string, short_name string, product_family string,
        main_product_code string, main_product_name string, sub_product_code string,
        sub_product_name string, product_category int, group_code bigint,
        own_claims_handling string, own_premium_handling string, max_policy_duration int,
        max_renewal_duration int, max_renewals int, min_age int, max_age int, max_sign_age int
    """,
    "product_groups": "group_code bigint, group_name string",
    "tariff_versions": """
        tariff_code string, tariff_name string, product_code string, zone_model string,
        valid_from date
    """,
    "tariff_lines": """
        tariff_code string, line_no int, line_type string, object_name string,
        log_instance string, max_age int, zone1_price decimal(18,2), zone2_price decimal(18,2),
        zone3_price decimal(18,2)
    """,
    "premium_definitions": """
        tariff_code string, product_code string, product_name string, version_no int,
        eff_start_date string, start_date string, end_date string, eff_end_date string,
        zone_model string, zone_model_desc string, zone_num string, zone_code string,
        zone_desc string, line_type string, min_age int, max_age int, max_sign_age int,
        premium_expr string
    """,
    "adjustment_files": "file_name string, line_no int, line_text string",
    "country_lists": "list_no bigint, body string",
}
