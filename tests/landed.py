"""Handwritten landing zone files for one order with two line items. All records are synthetic."""

from tests.workbooks import workbook_bytes

LANDING_FILES = {
    "erp_order_items/items.csv": "order_id;product_code;quantity;unit_price;total_item;item_status\n"
    " o1 ;p1;3;3,33;10.00;Faturado\nO1;P2;0;1;5.00; cancelado \n",
    "erp_order_headers/headers.csv": "order_id,order_date,customer_code,seller_id\nO1,31/01/2025,C1,v1\nO1,bad,C1,V9\n",
    "sellers/sellers.csv": "seller_id,seller_name,canal_id,status,regional_code,hire_date\n"
    "V1,Ana,1,Ativo,Sul,2020/01/02\nV2,Beto,7,Ativo,S,\n",
    "legacy_regions/regions.txt": "regional_code|active_flag|regional_name|manager_name|state\n"
    "S|S|Região Sul|Caio|Sta Catarina\nsul|S|Sul|Caio|Paraná\nXX|N|Teste||SP\n",
    "product_dump/products.json": '{"product": {"product_id": "p1", "name": "Cabo", "category": "Eletrônicos"}}\n',
    "deliveries/notices.json": '{"order_ref": "O1", "cost": 7.5, "timestamps": '
    '{"shipped_at": "01/02/2025 23:00", "delivered_at": "2025-02-05"}}\n'
    '{"order_ref": "O1", "cost": 1, "timestamps": {"shipped_at": "2025-02-09"}}\n',
    "support_tickets/tickets.json": '{"ticket_id": "T1", "order_id": "O1", "severity": "High "}\n',
    "sales_channels/channels.xlsx": workbook_bytes(
        [("id_canal", "nome_canal"), (1, "Loja")]
    ),
}
