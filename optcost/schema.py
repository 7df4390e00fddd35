"""Column names shared by the sales, cost and vehicle-line tables."""

VIN = "VIN"
OPTIONS_CODE = "Options_Code"
MODEL_TEXT = "Model_Text"
SALES_PRICE = "Sales_Price"
DEALER_CODE = "Dealer_Code"
MARKET = "Market"
SOLD_AT = "Sold_At"
LOADED_AT = "Loaded_At"

#: The eight columns of a sales line, in file order.
SALES_COLUMNS = [VIN, OPTIONS_CODE, MODEL_TEXT, SALES_PRICE, DEALER_CODE, MARKET, SOLD_AT, LOADED_AT]

MODEL_CODE = "Model_Code"
PRODUCTION_COST = "production_cost"
PROFIT = "profit"

#: Columns a costing run adds after the sales columns.
DERIVED_COLUMNS = [MODEL_CODE, PRODUCTION_COST, PROFIT]

SRC_ORDER = "src_order"
MODEL = "Model"
MATERIAL_COST = "Material_Cost"
MATERIAL_COST_AVG = "Material_Cost_avg"
COST_NOTE = "Cost_Note"

#: The lookup keys of the cost file and the value they carry.
COST_KEYS = [OPTIONS_CODE, MODEL]
LOOKUP_COLUMNS = [OPTIONS_CODE, MODEL, MATERIAL_COST]

NAMEPLATE_CODE = "nameplate_code"
BRAND = "brand"
PLATFORM = "platform"
NAMEPLATE_DISPLAY = "nameplate_display"
VEHICLE_LINE_COLUMNS = [NAMEPLATE_CODE, BRAND, PLATFORM, NAMEPLATE_DISPLAY]
VEHICLE_LINE_ATTRIBUTES = [BRAND, PLATFORM, NAMEPLATE_DISPLAY]

REVISION_ID = "Revision_Id"
CHANGE = "Change"
REVISED_AT = "Revised_At"
