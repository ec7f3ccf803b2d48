"""Declarative description of a CRM's exports: files, field mappings and rules.

A source spec says, per export, which table feeds it, which header becomes
which canonical field, and which checks the mapped fields must pass.  Jobs
take a spec as an argument, so a new CRM needs a new spec, not new code.

``MED_SPA_SPEC`` describes the appointment-based med-spa CRM whose exports
this library was built for.  Each field lists the headers it accepts: first
the snake_case column of the delivered table, then the header the CRM writes
in its CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from crmforge.functions.headers import normalize_header


@dataclass(frozen=True)
class Field:
    """One canonical field and the source headers it may come from, tried in order."""

    target: str
    headers: tuple[str, ...]


@dataclass(frozen=True)
class Rule:
    """A check on one mapped field.

    ``type`` is one of number, integer, float, boolean, date, datetime, email,
    phone or string.  ``pattern`` must match at the start of the text;
    ``minimum``/``maximum`` are inclusive bounds on numeric types.
    """

    field: str
    required: bool = False
    type: Optional[str] = None
    allowed_values: Optional[tuple[str, ...]] = None
    pattern: Optional[str] = None
    minimum: Optional[float] = None
    maximum: Optional[float] = None


@dataclass(frozen=True)
class ExportSpec:
    """How one export maps onto a canonical entity or a staged report table.

    ``kind`` is 'entity' for exports resolved into an entity, 'derivation' for
    exports that feed only derived entities, and 'report' for figures kept as
    they are.
    """

    name: str
    tables: tuple[str, ...]
    fields: tuple[Field, ...]
    kind: str = "entity"
    rules: tuple[Rule, ...] = ()


@dataclass(frozen=True)
class SourceSpec:
    source_system: str
    exports: tuple[ExportSpec, ...]
    # Rules for derived entities, which have no export of their own.
    derived_rules: dict = field(default_factory=dict)

    def export(self, name: str) -> ExportSpec:
        for e in self.exports:
            if e.name == name:
                return e
        raise KeyError(f"no export named {name!r} in the {self.source_system} spec")

    @property
    def file_names(self) -> dict[str, tuple[str, ...]]:
        """The names, without extension, that each export table's file may have."""
        return {e.tables[0]: e.tables for e in self.exports}

    def rules_for(self, name: str) -> tuple[Rule, ...]:
        for e in self.exports:
            if e.name == name:
                return e.rules
        return tuple(self.derived_rules.get(name, ()))

    @property
    def entity_exports(self) -> tuple[ExportSpec, ...]:
        return tuple(e for e in self.exports if e.kind == "entity")

    @property
    def report_exports(self) -> tuple[ExportSpec, ...]:
        return tuple(e for e in self.exports if e.kind != "entity")


def f(target: str, *headers: str) -> Field:
    """A field read from the given headers."""
    return Field(target, tuple(headers))


def auto(*headers: str) -> Field:
    """A field and a delivered column named after the normalised form of its CRM header."""
    name = normalize_header(headers[-1])
    return Field(name, tuple(dict.fromkeys((name, *headers))))


# Allowed appointment states of the med-spa CRM.
APPOINTMENT_STATES = ("arrived", "cancelled", "confirmed", "final", "no_show")

MED_SPA_SPEC = SourceSpec(
    source_system="med_spa_crm",
    exports=(
        ExportSpec("business", ("locations", "Location Records"), (
            f("source_id", "location_record_id", "LocationRecord id"),
            f("external_id", "external_id", "External Id"),
            f("name", "location_name", "Location Name"),
            f("city", "address_city", "Address City"),
            f("state", "address_state", "Address State"),
        ), rules=(Rule("name", required=True),)),
        ExportSpec("client", ("client_records", "Client Records"), (
            f("source_id", "client_record_id", "ClientRecord id"),
            f("external_id", "external_id", "External Id"),
            f("first_name", "first_name", "First Name"),
            f("last_name", "last_name", "Last Name"),
            f("email", "email_address", "Email Address"),
            f("mobile_phone", "mobile_phone", "Mobile Phone"),
            f("home_phone", "home_phone", "Home Phone"),
            f("work_phone", "work_phone", "Work Phone"),
            f("date_of_birth", "birthdate", "Birthdate"),
            f("city", "address_city", "Address City"),
            f("state", "address_state", "Address State"),
            f("zip", "address_zip", "Address Zip"),
            f("address_line1", "address_line_one", "Address Line One"),
            f("address_line2", "address_line_two", "Address Line Two"),
            f("referral_source", "referral_source_name", "Referral Source Name"),
            f("sms_marketing_enabled", "sms_marketing_enabled", "SMS Marketing Enabled"),
            f("email_marketing_enabled", "email_marketing_enabled", "Email Marketing Enabled"),
            f("created_at", "created_at_utc", "Created At (Utc)"),
        ), rules=(
            Rule("first_name", required=True),
            Rule("last_name", required=True),
            Rule("email", type="email"),
            Rule("mobile_phone", type="phone"),
        )),
        ExportSpec("professional", ("staff_records", "Staff Records"), (
            f("source_id", "staff_record_id", "StaffRecord id"),
            f("external_id", "external_id", "External Id"),
            f("first_name", "first_name", "First Name"),
            f("last_name", "last_name", "Last Name"),
            f("email", "email_address", "Email Address"),
            f("mobile_phone", "mobile_phone", "Mobile Phone"),
            f("role_id", "role_id", "Role Id"),
            f("role_name", "role_name", "Role Name"),
        ), rules=(
            Rule("first_name", required=True),
            Rule("last_name", required=True),
            Rule("email", type="email"),
        )),
        ExportSpec("service", ("service_records", "Service Records"), (
            f("source_id", "service_record_id", "ServiceRecord id"),
            f("external_id", "external_id", "External Id"),
            f("name", "service_name", "Service Name"),
            f("category_id", "category_id", "Category Id"),
            f("category_name", "category_name", "Category Name"),
            f("is_active", "is_active", "Is Active"),
            f("default_price", "default_price", "Default Price"),
        ), rules=(
            Rule("name", required=True),
            Rule("default_price", type="number"),
        )),
        ExportSpec("package", ("package_sales", "Package Sales"), (
            f("source_id", "package_name", "Sale package_name"),
            f("name", "package_name", "Sale package_name"),
            f("location_name", "location_name", "Location name"),
            f("gross_price", "gross_package_sales", "Gross Package Sales"),
            f("net_price", "net_package_sales", "Net Package Sales"),
            f("tax", "package_sales_tax", "Package Sales Tax"),
        )),
        ExportSpec("appointment", ("appointment_services", "Appointment Service Records"), (
            f("source_id", "appointment_service_record_id", "AppointmentServiceRecord id"),
            f("location_id", "location_id", "Location Id"),
            f("appointment_id", "appointment_id", "Appointment Id"),
            f("client_id", "client_id", "Client Id"),
            f("staff_id", "staff_id", "Staff Id"),
            f("service_id", "service_id", "Service Id"),
            f("staff_requested", "staff_requested", "Staff Requested"),
            f("start_date", "start_on", "Start On"),
            f("start_time", "start_at", "Start At"),
            f("end_time", "end_at", "End At"),
            f("cancellation_reason", "cancellation_reason", "Cancellation Reason"),
            f("cancelled_at", "cancelled_at_utc", "Cancelled At (Utc)"),
            f("state", "appointment_state", "Appointment State"),
        ), rules=(
            Rule("start_date", required=True, type="date"),
            Rule("state", required=True, allowed_values=APPOINTMENT_STATES),
        )),
        ExportSpec("payment", ("payment_records", "Payments & Refunds"), (
            f("source_id", "transaction_id", "Transaction id"),
            f("created_on", "created_on", "Created On"),
            f("location_name", "location_name", "Location Name"),
            f("client_name", "client_name", "Client Name"),
            f("order_number", "order_number", "Order #"),
            f("payment_method", "payment_method", "Payment Method"),
            f("note", "note", "Note"),
            f("amount", "transaction_amount", "Transaction Amount"),
        ), rules=(
            Rule("amount", required=True, type="number"),
            Rule("created_on", required=True, type="datetime"),
        )),
        ExportSpec("product_sale", ("product_sale_totals", "Product Sales"), (
            f("source_id", "retail_product_name", "Sale retail_product_name"),
            f("product_name", "retail_product_name", "Sale retail_product_name"),
            f("brand_name", "product_brand_name", "Product brand_name"),
            f("net_sales", "net_retail_product_sales", "Net Retail Product Sales"),
            f("sales_tax", "retail_product_sales_tax", "Retail Product Sales Tax"),
            f("quantity_sold", "product_quantity_sold", "Product Quantity Sold"),
            f("sales_per_order", "sales_per_order", "Sales per Order"),
        ), rules=(
            Rule("product_name", required=True),
            Rule("net_sales", required=True, type="number"),
        )),
        ExportSpec("outreach_message", ("campaign_results", "Marketing Generated Appointments"), (
            f("campaign_type", "campaign_type_name", "MarketingCommunications campaign_type_name"),
            f("appointments_completed", "appointments_completed", "Appointments Completed"),
            f("appointments_booked", "appointments_booked", "Appointments Booked"),
            f("appointment_sales", "appointment_sales", "Appointment Sales"),
        ), rules=(
            Rule("type"),
            Rule("campaign_name"),
        )),
        # Exports that feed only derived entities.
        ExportSpec("client_sale", ("client_sale_totals", "Client Sales"), (
            f("source_id", "client_name", "Client name"),
            f("client_mobile", "client_mobile", "Client Mobile #"),
            auto("gross_sales", "Gross Sales"),
            auto("net_sales", "Net Sales"),
            auto("service_count", "Service Count"),
            auto("service_sales", "Service Sales"),
            auto("net_retail_product_sales", "Net Retail Product Sales"),
            auto("net_package_sales", "Net Package Sales"),
            auto("Client Age"),
            auto("order_count", "Order Count"),
            auto("Product Sales"),
            auto("Promotional Offers"),
            f("requested_appointment_pct", "Requested Appointment %"),
            auto("Requested Appointment Count"),
            auto("Retail Product Client Count"),
            auto("Retail Product Count"),
            auto("Sales per Order"),
            auto("Appointment Count"),
            auto("Client Active"),
            auto("Gift Card Sales"),
        ), kind="derivation"),
        ExportSpec("detailed_line_item", ("line_item_details", "Detailed Line Item"), (
            f("source_id", "sale_id", "Sale id"),
            auto("sale_date", "Sale Date"),
            auto("location_name", "Location Name"),
            auto("client_name", "Client Name"),
            auto("staff_name", "Staff Name"),
            auto("service_name", "Service Name"),
            auto("retail_product_name", "Retail Product Name"),
            auto("membership_name", "Membership Name"),
            auto("package_name", "Package Name"),
            auto("sale_type", "Sale Type"),
            auto("line_item_type", "Line Item Type"),
            auto("gross_sales", "Gross Sales"),
            auto("discount_amount", "Discount Amount"),
            auto("refunds", "Refunds"),
            auto("net_sales", "Net Sales"),
            auto("sales_tax", "Sales Tax"),
        ), kind="derivation"),
        # Report exports: imported figures, kept as staged tables.
        ExportSpec("service_sale", ("service_sales", "Service Sales"), (
            f("source_id", "service_name", "Service name"),
            f("category_name", "category_name", "Service category_name"),
            auto("Service Sales"),
            auto("Service Sales Tax"),
            auto("Service Count"),
            auto("Service Client Count"),
            auto("Service Sales per Appointment"),
        ), kind="report"),
        ExportSpec("membership", ("membership_summaries", "Membership Summary"), (
            f("source_id", "membership_name", "MembershipSummary membership_name"),
            f("name", "membership_name", "MembershipSummary membership_name"),
            f("starting_active_memberships", "starting_active_memberships", "Starting # Active Memberships"),
            f("memberships_activated", "memberships_activated", "# Memberships Activated"),
            f("memberships_paused", "memberships_paused", "# Memberships Paused"),
            f("memberships_past_due", "memberships_past_due", "# Memberships Past Due"),
            f("memberships_canceled", "memberships_canceled", "# Memberships Canceled"),
            f("memberships_scheduled_cancellation", "memberships_scheduled_cancellation", "# Memberships Scheduled Cancellation"),
            f("ending_active_memberships", "ending_active_memberships", "Ending # Active Memberships"),
            auto("New Membership Sales"),
            auto("Recurring Membership Sales"),
            auto("Total Membership Sales"),
        ), kind="report"),
        ExportSpec("marketing_campaign", ("campaign_performance", "Marketing Campaign Performance"), (
            f("source_id", "campaign_type_name", "MarketingCommunications campaign_type_name"),
            f("campaign_type", "campaign_type_name", "MarketingCommunications campaign_type_name"),
            f("location_name", "location_name", "MarketingCommunications location_name"),
            auto("Recipient Count"),
            auto("Emails Sent"),
            auto("Bounces"),
            auto("Email Unsubscribes"),
            auto("Texts Sent"),
            auto("Texts Failed"),
            auto("Text Unsubscribes"),
            auto("Clicks"),
            f("click_rate", "click_pct", "Click %"),
            auto("Appointments Booked"),
            auto("Appointments Completed"),
        ), kind="report"),
        ExportSpec("discount", ("discount_offers", "Discounts & Offers"), (
            f("source_id", "description", "LineItemDiscount description"),
            f("description", "description", "LineItemDiscount description"),
            f("operator_name", "operator_name", "LineItemDiscount operator_name"),
            auto("Services Count"),
            auto("Client Count"),
            auto("Appointment Count"),
            auto("Discount Total"),
        ), kind="report"),
        ExportSpec("staff_retention", ("staff_retention", "Staff Retention"), (
            f("source_id", "staff_name", "StaffRetentionExisting staff_name"),
            f("staff_name", "staff_name", "StaffRetentionExisting staff_name"),
            auto("Client Count"),
            f("thirty_day_revisit", "revisit_30_day_pct", "30-day Business Revisit (%)"),
            f("sixty_day_revisit", "revisit_60_day_pct", "60-day Business Revisit (%)"),
            f("ninety_day_revisit", "revisit_90_day_pct", "90-day Business Revisit (%)"),
        ), kind="report"),
        ExportSpec("staff_performance", ("staff_performance", "Staff Performance"), (
            f("source_id", "staff_name", "Staff Name"),
            f("staff_name", "staff_name", "Staff Name"),
            f("role_name", "role_name", "Staff role_name"),
            auto("Hours Booked"),
            auto("Hours Scheduled"),
            f("utilization_pct", "utilization_pct", "Utilization %"),
            f("prebooked_pct", "prebooked_pct", "Prebooked %"),
            f("self_booked_pct", "self_booked_pct", "Self-booked %"),
            auto("Appointment Count"),
            auto("Service Count"),
            auto("Service Sales"),
            auto("Service Sales per Appointment"),
            auto("Tip Sales"),
            auto("Order Client Count"),
            auto("Service Client Count"),
            auto("New Client Count"),
            auto("Returning Client Count"),
        ), kind="report"),
        ExportSpec("referral_source", ("referral_sources", "Referral Sources By Client"), (
            f("source_id", "referral_source_name", "Client referral_source_name"),
            f("referral_source_name", "referral_source_name", "Client referral_source_name"),
            auto("Client name"),
            auto("Service Count"),
            auto("Service Sales"),
            auto("Product Quantity Sold"),
            auto("Net Retail Product Sales"),
            auto("Net Total Membership Sales"),
            auto("Net Package Sales"),
            auto("Tip Sales"),
            auto("Sales per Order"),
        ), kind="report"),
        ExportSpec("location_retention", ("location_retention", "Location Retention"), (
            f("source_id", "location_name", "LocationRetentionExisting location_name"),
            f("location_name", "location_name", "LocationRetentionExisting location_name"),
            auto("Client Count"),
            f("thirty_day_revisit", "revisit_30_day_pct", "30-day Business Revisit (%)"),
            f("sixty_day_revisit", "revisit_60_day_pct", "60-day Business Revisit (%)"),
            f("ninety_day_revisit", "revisit_90_day_pct", "90-day Business Revisit (%)"),
        ), kind="report"),
        ExportSpec("sales_breakdown", ("sales_breakdown", "Sales Breakdown"), (
            f("source_id", "staff_name", "Staff Name"),
            f("staff_name", "staff_name", "Staff Name"),
            f("role_name", "role_name", "Staff role_name"),
            auto("Hours Scheduled"),
            auto("Order Client Count"),
            auto("Appointment Count"),
            f("prebooked_pct", "prebooked_pct", "Prebooked %"),
            auto("Service Count"),
            auto("Service Sales"),
            auto("Product Quantity Sold"),
            auto("Net Retail Product Sales"),
            auto("Net Total Membership Sales"),
            auto("Net Package Sales"),
            auto("Retail Product Sales Tax"),
            auto("Package Sales Tax"),
            auto("Membership Sales Tax"),
            auto("Tip Sales"),
            auto("Business Charges"),
            auto("Sales per Order"),
        ), kind="report"),
        ExportSpec("discount_sales", ("discount_sales", "Discount Sales"), (
            f("source_id", "discount_name", "Sale discount_name"),
            f("discount_name", "discount_name", "Sale discount_name"),
            auto("Staff Name"),
            f("day_of_week", "day_of_week", "SaleDate DayOfWeekShort"),
            auto("Order Count"),
            auto("Discount Amount"),
        ), kind="report"),
        ExportSpec("membership_sales", ("membership_sales", "Membership Sales"), (
            f("source_id", "membership_name", "Sale membership_name"),
            f("membership_name", "membership_name", "Sale membership_name"),
            auto("Location name"),
            auto("Membership Sales Tax"),
            auto("Gross New Membership Sales"),
            auto("Gross Recurring Membership Sales"),
            auto("Gross Total Membership Sales"),
            auto("Net New Membership Sales"),
            auto("Net Recurring Membership Sales"),
            auto("Net Total Membership Sales"),
            auto("New Memberships Count"),
            auto("Recurring Membership Count"),
            auto("Total Membership Count"),
        ), kind="report"),
        ExportSpec("schedule", ("schedule_records", "Schedule Records"), (
            f("source_id", "schedule_record_id", "ScheduleRecord id"),
            auto("Location Id"),
            auto("Staff Id"),
            auto("Start On"),
            auto("Start At"),
            auto("End At"),
        ), kind="report"),
        ExportSpec("voucher", ("voucher_redemptions", "Voucher Redemptions"), (
            f("source_id", "service_name", "VoucherRedemption service_name"),
            f("service_name", "service_name", "VoucherRedemption service_name"),
            auto("Client name"),
            f("redemption_count", "redemption_count", "Voucher Redemptions"),
            f("redemption_value", "redemption_value", "Voucher Redemption Value"),
        ), kind="report"),
    ),
    derived_rules={
        "client_package": (
            Rule("client_id", required=True),
            Rule("package_id", required=True),
            Rule("purchase_date", required=True, type="datetime"),
        ),
    },
)
