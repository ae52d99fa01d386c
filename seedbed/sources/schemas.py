"""Declared schemas of the nursery tables, with column defaults.

All ids and quantities are bigint, money is decimal(14,2), stamps are
timestamp_ntz (wall-clock, no zone). `DEFAULTS` gives the value a column
takes when a source lacks it (see `conform_schema`).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "sites": "id bigint, name string, code string, type string, capacity bigint, description string, "
             "region string, address string, status string, is_source boolean, "
             "created_at timestamp_ntz, updated_at timestamp_ntz",
    "staff": "id bigint, full_name string, username string, email string, phone string, role string, "
             "location_id bigint, avatar_path string, status string, created_at timestamp_ntz, "
             "updated_at timestamp_ntz",
    "varieties": "id bigint, seedling_type_id bigint, name string, code string, description string, "
                 "created_at timestamp_ntz, updated_at timestamp_ntz",
    "sensor_devices": "id bigint, location_id bigint, device_code string, api_key string, label string, "
                      "is_active boolean, last_seen_at timestamp_ntz, created_at timestamp_ntz",
    "seedling_batches": "id bigint, batch_code string, seedling_type_id bigint, variety_id bigint, "
                        "rootstock_type_id bigint, source_location_id bigint, received_date date, "
                        "initial_quantity bigint, notes string, label_code_type string, qr_payload string, "
                        "barcode_value string, created_by bigint, created_at timestamp_ntz, "
                        "updated_at timestamp_ntz, batch_number string",
    "seedling_inventory": "id bigint, batch_id bigint, location_id bigint, current_stage string, "
                          "quantity_available bigint, defect_quantity bigint, last_activity_at timestamp_ntz, "
                          "created_at timestamp_ntz, updated_at timestamp_ntz",
    "seedling_history": "id bigint, batch_id bigint, inventory_id bigint, action_type string, "
                        "from_location_id bigint, to_location_id bigint, previous_stage string, "
                        "next_stage string, quantity bigint, defect_quantity bigint, image_paths string, "
                        "stage_date timestamp_ntz, approval_status string, requires_approval boolean, "
                        "approved_by bigint, approved_at timestamp_ntz, approval_note string, "
                        "reference_type string, reference_id bigint, notes string, created_by bigint, "
                        "created_at timestamp_ntz",
    "nursery_orders": "id bigint, order_number string, client_name string, customer_name string, "
                      "customer_phone string, location_id bigint, status string, order_date timestamp_ntz, "
                      "note string, notes string, total_amount decimal(14,2), total_quantity bigint, "
                      "quantity bigint, fulfilled_quantity bigint, shortage_quantity bigint, "
                      "expected_date date, batch_id bigint, seedling_type_id bigint, variety_id bigint, "
                      "created_by bigint, sold_by bigint, sold_at timestamp_ntz, created_at timestamp_ntz, "
                      "updated_at timestamp_ntz, record_type string, payment_status string, "
                      "paid_amount decimal(14,2)",
    "order_items": "id bigint, order_id bigint, batch_id bigint, inventory_id bigint, quantity bigint, "
                   "unit_price decimal(14,2), total_price decimal(14,2), created_at timestamp_ntz",
    "tasks": "id bigint, title string, description string, location_id bigint, assigned_to bigint, "
             "created_by bigint, status string, priority string, due_date timestamp_ntz, "
             "completed_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz",
    "greenhouse_stage_log": "id bigint, location_id bigint, action_date date, from_stage string, "
                            "to_stage string, quantity bigint, notes string, image_paths string, "
                            "created_by bigint, source_transfer_id bigint, created_at timestamp_ntz, "
                            "seedling_type_id bigint, variety_id bigint, rootstock_type_id bigint, "
                            "action_type string, variety_quantity bigint, from_rootstock_type_id bigint",
    "sensor_feed": "feed_id bigint, api_key string, temperature string, humidity string, "
                   "received_at timestamp_ntz",
    "stock_commands": "id bigint, command string, transfer_id bigint, transfer_code string, transfer_type string, "
                      "transfer_date timestamp_ntz, batch_id bigint, location_id bigint, to_location_id bigint, "
                      "from_stage string, to_stage string, quantity bigint, failed_quantity bigint, "
                      "defect_quantity bigint, variety_id bigint, seedling_type_id bigint, rootstock_type_id bigint, "
                      "from_rootstock_type_id bigint, notes string, created_by bigint, created_at timestamp_ntz",
    "payments": "id bigint, order_id bigint, amount decimal(14,2), payment_method string, payment_date timestamp_ntz, "
                "status string, note string, created_by bigint, created_at timestamp_ntz",
    "api_requests": "id bigint, forwarded_for string, remote_ip string, method string, path string, "
                    "received_at timestamp_ntz, chat_id bigint, text string",
    "customers": "id bigint, name string, phone string, phone2 string, email string, address string, "
                 "is_active boolean, created_by bigint, created_at timestamp_ntz",
}

# Column defaults of the nursery schema, as SQL literals. Columns not listed
# default to NULL.
DEFAULTS = {
    "sites": {"type": "'greenhouse'", "capacity": "0", "status": "'active'", "is_source": "false"},
    "staff": {"role": "'operator'", "status": "'active'"},
    "seedling_batches": {"label_code_type": "'qr'"},
    "seedling_inventory": {"current_stage": "'received'", "quantity_available": "0",
                           "defect_quantity": "0"},
    "seedling_history": {"quantity": "0", "defect_quantity": "0", "approval_status": "'approved'",
                         "requires_approval": "false"},
    "nursery_orders": {"status": "'new'", "total_amount": "0", "total_quantity": "0", "quantity": "0",
                       "fulfilled_quantity": "0", "shortage_quantity": "0", "record_type": "'order'",
                       "payment_status": "'unpaid'", "paid_amount": "0"},
    "order_items": {"unit_price": "0", "total_price": "0"},
    "tasks": {"status": "'open'", "priority": "'medium'"},
    "sensor_devices": {"is_active": "true"},
    "customers": {"is_active": "true"},
}

# Tables of fixed size (dimensions). Their row counts do not grow with the
# facts, which is what makes broadcasting them safe.
DIMENSIONS = ("sites", "staff", "varieties", "sensor_devices")

TABLES = tuple(DDL)


def schema_of(table: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(DDL[table])
