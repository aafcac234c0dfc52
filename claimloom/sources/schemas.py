"""Declared schemas of the back-office tables. Timestamps are in local time, without a time zone."""

MONEY = "decimal(19,4)"

# The amount, unit, rate and factor columns of `result_amount`, in table order.
MEASURES = tuple("""
    authorization_required referral_required adjusted_contract_amount alternate_course_member_expense
    anesthesia_base_units authorization_cost authorization_units balance_billable benefit_contract_value_rate
    benefit_limit_amount benefit_limit_anesthesia_base_units benefit_limit_bna_conversion_factor
    benefit_limit_cpt_multiplier benefit_limit_gpci_malpractice_expense_rvu
    benefit_limit_gpci_practice_expense_rvu benefit_limit_gpci_work_rvu benefit_limit_malpractice_expense_rvu
    benefit_limit_medical_conversion_factor benefit_limit_practice_expense_rvu benefit_limit_rvu
    benefit_limit_total_anesthesia_units benefit_limit_work_rvu billed_code_contract_amount
    bna_conversion_factor cob_payment_excess_amount code_depreciation_base_amount code_depreciation_percent
    code_depreciation_rank coinsurance_amount coinsurance_percent contract_amount contracted_copay_amount
    copay_amount cpt_multiplier daily_limit_rank deductible_amount eligible_units eligible_visits
    exceeds_contract_amount expected_payment_amount expected_rvu externally_priced_amount
    ffs_equiv_bna_conversion_factor ffs_equiv_cpt_multiplier ffs_equiv_gpci_malpractice_expense_rvu
    ffs_equiv_gpci_practice_expense_rvu ffs_equiv_gpci_work_rvu ffs_equiv_malpractice_expense_rvu
    ffs_equiv_medical_conversion_factor ffs_equiv_practice_expense_rvu ffs_equiv_rvu ffs_equiv_work_rvu
    ffs_equivalent_amount first_coverage_distribution_amount first_coverage_provider_amount
    gpci_malpractice_expense_rvu gpci_practice_expense_rvu gpci_work_rvu indemnity_amount ineligible_amount
    malpractice_expense_rvu medical_conversion_factor member_expense_amount
    missing_authorization_penalty_amount mips_negative_adjustment_amount mips_positive_adjustment_amount
    sequestration_adjustment_amount exceeds_billed_amount net_payment pre_existing_condition_penalty_amount
    practice_expense_rvu provider_discount provider_responsibility_amount referral_cost referral_units rvu
    savings_amount supp_plan_covered_amount total_anesthesia_units total_member_responsibility visits
    withhold_amount withhold_percent work_rvu write_off_amount
    """.split())

SCHEMAS = {
    "claim": """
        claim_id bigint, claim_ud string, repriced_network string, adjudication_status_id int,
        modified_date timestamp_ntz, modified_user_name string, received_date date,
        adjudicated_date timestamp_ntz""",
    "claim_line": f"""
        claim_procedure_id bigint, claim_id bigint, claim_line_sequence int, is_negated boolean,
        procedure_code string, billed_amount {MONEY}""",
    "claim_result_code": "claim_id bigint, result_code_id int",
    "result_key": "result_key_id bigint, claim_procedure_id bigint, provider_network_id bigint",
    "result_override": """
        result_key_id bigint, provider_network_id bigint, network_level_id int, network_reason_id int,
        level_reason_id int, created_user_name string, modified_user_name string,
        modified_date timestamp_ntz, active boolean""",
    "provider_network": """
        provider_network_id bigint, provider_network_nm string,
        network_map array<struct<repriced_network: string, provider_network_nm: string>>""",
    "result_amount": f"""
        adjudication_result_amount_id bigint, claim_procedure_id bigint, plan_iteration_index int,
        {", ".join(f"{measure} {MONEY}" for measure in MEASURES)},
        is_capitated boolean, active boolean, created_user_name string, created_date timestamp_ntz,
        modified_user_name string, modified_date timestamp_ntz""",
    "mismatch_worklist": """
        claim_id bigint, claim_ud string, repriced_network string, base_network string,
        override_network string, expected_network string, to_process boolean, created_user_name string,
        created_date timestamp_ntz, modified_date timestamp_ntz, modified_user_name string""",
    "batch_worklist": """
        work_id bigint, batch_id bigint, claim_id bigint, new_claim_id bigint, to_negate boolean,
        to_clear boolean, to_adjudicate boolean, negate_time timestamp_ntz, clear_time timestamp_ntz,
        adjudicate_time timestamp_ntz""",
    "command_event": """
        command_id bigint, batch_id bigint, action string, ts timestamp_ntz, delta int, server_id bigint,
        body string""",
    "agent_job": """
        job_id string, name string, enabled int, description string, date_created timestamp_ntz,
        date_modified timestamp_ntz, category_id int, category_name string, owner_sid binary,
        version_number int, start_step_id int, notify_level_eventlog int, notify_level_email int,
        notify_level_netsend int, notify_level_page int, notify_email_operator_id int,
        notify_netsend_operator_id int, notify_page_operator_id int, delete_level int,
        originating_server_id bigint, master_server_id int,
        steps array<struct<
            step_id: int, step_name: string, subsystem: string, command: string, database_name: string,
            database_user_name: string, retry_attempts: int, retry_interval: int, on_success_action: int,
            on_fail_action: int, last_run_outcome: int, last_run_date: int, last_run_time: int,
            last_run_duration: int>>,
        schedules array<struct<
            schedule_id: bigint, name: string, enabled: int, freq_type: int, freq_interval: int,
            freq_subday_type: int, freq_subday_interval: int, active_start_time: int, next_run_date: int,
            next_run_time: int>>,
        runs array<struct<start_execution_date: timestamp_ntz, stop_execution_date: timestamp_ntz>>""",
    "upload_file": """
        file_path string, layout string, field_delimiter string, has_header boolean,
        uploaded_at timestamp_ntz, content string""",
    "claim_payee": "claim_id bigint, provider_id bigint, partner_id bigint",
    "provider": """
        provider_id bigint, provider_name string, provider_number string, tax_id string, street string,
        city string, state string, postal_code string""",
    "payment_partner": """
        partner_id bigint, partner_name string, interchange_id string, street string, city string, state string,
        postal_code string""",
}
